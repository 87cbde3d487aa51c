"""Panels, balances, forecasts and distances of trading series against SQL and plain Python.

Trade rows, responses and regions in this file are made up for the tests.
"""

import datetime as dt
import json
import math
import os
import statistics

import pytest
from pyspark.sql import functions as F

from paddock.operators import outliers, panel
from paddock.plans import panel as plans, panel_sql, trade
from tests.helpers import assert_same, data_dir, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["SERIES_PANEL", "TRADE_YEAR_BALANCE", "SERIES_HISTORY", "TRADE_PRICE_INDEX", "TRADE_PRICE_OUTLIERS"])
def test_matches_reference_sql(spark, scale, name):
    folder = data_dir(scale)
    assert_same(getattr(plans, name.lower())(spark, folder), getattr(panel_sql, name), folder)


def test_panel_is_gapless_and_keeps_totals(spark):
    folder = data_dir("odd")
    rows = plans.series_panel(spark, folder)
    assert {r["count"] for r in rows.groupBy(*panel.PARTS).count().collect()} == {60}
    total = trade.labelled_rows(spark, folder).agg(F.sum("value")).first()[0]
    assert rows.agg(F.sum("total_value")).first()[0] == total


def test_forecasts_beat_last_year_and_see_no_later_row(spark):
    labelled = trade.labelled_rows(spark, data_dir("sf0.01"))
    found = panel.series_forecast(labelled).cache()
    last_year = panel.series_panel(labelled).select(*panel.PARTS, "month", (F.col("total_value") - F.col("value_change")).alias("before"))
    off, actual = F.col("forecast_value") - F.col("actual_value"), F.col("actual_value")
    row = found.join(last_year, [*panel.PARTS, "month"]).agg(
        F.avg(off * off).alias("own"), F.avg((F.col("before") - actual) ** 2).alias("naive"),
        (F.sum("forecast_value") / F.sum(actual)).alias("ratio"), F.min("forecast_value").alias("least"), F.count(F.lit(1)).alias("n"),
    ).first()
    assert row.own <= row.naive and abs(row.ratio - 1) <= 0.25 and row.least >= 0 and row.n == found.count()
    later = F.col("period") > F.lit(dt.date(2023, 9, 30))
    changed = panel.series_forecast(labelled.withColumn("value", F.when(later, F.col("value") * 7 + 1).otherwise(F.col("value"))))
    assert spark_rows(changed.drop("actual_value")) == spark_rows(found.drop("actual_value"))
    assert panel.series_forecast(labelled.limit(0)).count() == 0


def test_medians_are_exact_with_ties_and_even_groups(spark):
    values = {"odd": [3.0, 1.0, 2.0], "even": [1.0, 2.0, 9.0, 4.0], "tied": [5.0] * 7 + [1.0, 8.0], "close": [1.00001, 1.00002, 1.00003, 1.00004], "one": [-2.5]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "g string, v double")
    found = outliers.exact_medians(rows.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n")), ["g"], "v")
    assert {r.g: r.median for r in found.collect()} == {k: statistics.median(v) for k, v in values.items()}


def test_price_outliers_do_not_depend_on_the_currency(spark):
    labelled = trade.labelled_rows(spark, data_dir("sf0.01"))
    scores = [spark_rows(outliers.price_outliers(rows).select("source_file", "period", "state", "score"))
              for rows in (labelled, labelled.withColumn("value", F.col("value") * 1000))]
    assert scores[0] and scores[0] == scores[1]
    assert outliers.price_outliers(labelled.limit(0)).count() == 0


def kilometres(a, b):
    (p, l), (q, m) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


CROSSING = (49.001291, -111.960102)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """A folder of tables with state spellings, revisions and ties."""
    folder = str(tmp_path_factory.mktemp("tables"))

    def square(x, y, side=1.0):
        ring = [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]
        return [[[{"x": float(a), "y": float(b)} for a, b in ring]]]

    counties = [("30001", "30", "001", "A", square(-110, 45)), ("30003", "30", "003", "B", square(-108, 46)), ("30005", "30", "005", "Flat", square(0, 0, 0.0)),
                ("48001", "48", "001", "C", square(-100, 30)), ("16001", "16", "001", "D", square(-114, 43)), ("02001", "02", "001", "E", square(-150, 60))]
    spark.createDataFrame(counties, "geoid string, statefp string, countyfp string, name string, geometry array<array<array<struct<x:double,y:double>>>>").write.parquet(f"{folder}/county_boundaries.parquet")
    cattle = {"source_desc": "CENSUS", "agg_level_desc": "COUNTY", "year": "2022", "commodity_desc": "CATTLE",
              "short_desc": "CATTLE, INCL CALVES - INVENTORY", "domain_desc": "TOTAL"}

    def record(name, state, county, value, load):
        return cattle | {"state_name": name, "state_ansi": state, "county_ansi": county, "Value": value, "load_time": load}

    data = [record("MONTANA", "30", "1", "1,000", "2023-01-01"), record("MONTANA", "30", "001", " 3,000", "2024-01-01"), record("MONTANA", "30", "1", "2,000", "2024-01-01"),
            record("MONTANA", "30", "3", "500", "2023-01-01"), record("MONTANA", "30", "3", "(D)", "2025-01-01"), record("MONTANA", "30", "5", "70", "2023-01-01"),
            record("TEXAS", "48", "1", "9,000", "2023-01-01"), record("IDAHO", "16", "1", "600", "2023-01-01"), record("ALASKA", "2", "1", "5", "2023-01-01")]
    body = json.dumps({"data": data})
    spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 200, "q", body)], "response_id long, requested_at timestamp, http_status int, query string, body string").write.parquet(f"{folder}/inventory_responses.parquet")
    spark.createDataFrame([("K", "calf"), ("X", None)], "commodity string, label string").write.parquet(f"{folder}/commodity_lookup.parquet")
    day = dt.date(2021, 1, 1)
    rows = [("f", day, "K", state, value, q, animal, flow, dt.datetime(2021, 3, 1)) for state, value, q, animal, flow in [
        ("Montana", 100, 1, "Bovine", "Export"), (" MONTANA ", 20, None, "Bovine", "Export"), ("Montana", 5, 1, "Equine", "Export"),
        ("Montana", 7, 2, "Bovine", "Import"), ("Texas", 400, 4, "Bovine", "Export"), ("Idaho", 90, 3, "Bovine", "Export"), ("Alaska", 1, 1, "Bovine", "Export"), ("Atlantis", 9, 1, "Bovine", "Export")]]
    spark.createDataFrame(rows, "source_file string, period date, commodity string, state string, value long, quantity long, animal_type string, flow_type string, loaded_at timestamp").write.parquet(f"{folder}/trade_records.parquet")
    return folder


MONTANA = ((45.5 * 3000 + 46.5 * 500) / 3500, (-109.5 * 3000 - 107.5 * 500) / 3500)
TEXAS, IDAHO = (30.5, -99.5), (43.5, -113.5)


def test_a_load_merged_twice_counts_once(spark, tmp_path):
    path, schema = f"{tmp_path}/series", trade.trade_rows(spark, data_dir("odd")).schema
    lookup = spark.createDataFrame([("K", "calf")], "commodity string, label string")

    def load(*values):
        return spark.createDataFrame([("f", dt.date(2021, m, 1), "K", "Idaho", v, 1, "Bovine", "Export", dt.datetime(2021, 9, 1)) for m, v in values], schema)

    trade.write_series_table(trade.series.trade_series(load((1, 5)).withColumn("label", F.lit("calf"))), path)
    trade.upsert_series(spark, path, load((1, 10), (2, 20)), lookup, load="may")
    trade.upsert_series(spark, path, load((2, 3)), lookup, load="june")
    want = [(1, 15), (2, 23)]
    assert sorted((r.period.month, r.total_value) for r in trade.read_series_table(spark, path).collect()) == want
    trade.upsert_series(spark, path, load((1, 10), (2, 20)), lookup, load="may")
    # A merge that stopped after its load was kept is completed by the next attempt.
    trade._write_load(trade.series.monthly_series(load((3, 7)).withColumn("label", F.lit("calf"))), f"{path}/_loads", "july")
    trade.upsert_series(spark, path, load((3, 7)), lookup, load="july")
    assert sorted((r.period.month, r.total_value) for r in trade.read_series_table(spark, path).collect()) == [*want, (3, 7)]
    assert os.path.isdir(f"{path}/_loads")
