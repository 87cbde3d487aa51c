"""Trade chain on small hand-made rows whose results are worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.operators import cleaning, lookup, quality, series

D = dt.date
SCHEMA = (
    "source_file string, period date, commodity string, state string, value bigint, quantity bigint, "
    "animal_type string, flow_type string, loaded_at timestamp"
)
T0 = dt.datetime(2025, 1, 1)

# Invented trade rows covering every cleaning rule: range ends, NULLs, signs, labels,
# an exact duplicate pair and a mid-month date.
ROWS = [
    (D(2019, 9, 1), "Montana", "C0", 100, 1, "Bovine", "Export"),
    (D(2019, 10, 1), "Montana", "C0", 1000, 2, "Bovine", "Export"),
    (D(2019, 10, 1), "Montana", "C1", 500, None, "Bovine", "Export"),
    (D(2019, 11, 1), "Montana", "C0", 900, 3, "Bovine", "Export"),
    (D(2024, 9, 30), "Texas", "C2", 700, 0, "Bovine", "Import"),
    (D(2024, 10, 1), "Texas", "C2", 100, 1, "Bovine", "Import"),
    (None, "Texas", "C2", 100, 1, "Bovine", "Import"),
    (D(2020, 1, 1), None, "C4", 100, 1, "Equine", "Export"),
    (D(2020, 1, 1), "Idaho", "C4", None, 1, "Equine", "Export"),
    (D(2020, 1, 1), "Idaho", "C4", -5, 1, "Equine", "Export"),
    (D(2020, 1, 1), "Idaho", "C4", 100, -1, "Equine", "Export"),
    (D(2020, 1, 1), "Idaho", "C8", 100, 1, "Equine", "Import"),
    (D(2020, 1, 1), "Idaho", "C9", 100, 1, "Equine", "Import"),
    (D(2020, 1, 1), "Idaho", "C4", 350, 1, "Equine", "Import"),
    (D(2020, 1, 1), "Idaho", "C4", 350, 1, "Equine", "Import"),
    (D(2020, 1, 15), "Idaho", "C4", 0, 4, "Equine", "Import"),
]
LOOKUP = [("C0", "a"), ("C1", "a"), ("C2", "b"), ("C3", "b"), ("C4", "c"), ("C5", "c"),
          ("C6", "d"), ("C7", "d"), ("C8", None)]


@pytest.fixture(scope="module")
def trade(spark):
    rows = [("f.csv", p, c, s, v, q, a, fl, T0) for (p, s, c, v, q, a, fl) in ROWS]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def lookup_df(spark):
    return spark.createDataFrame(LOOKUP, "commodity string, label string")


@pytest.fixture(scope="module")
def labelled(trade, lookup_df):
    return lookup.drop_unlabelled(cleaning.clean_trade_rows(trade), lookup_df)


def test_series_table(labelled):
    got = {
        (r.series_id, r.period): (r.total_value, r.total_quantity, r.num_transactions, r.avg_unit_price, r.year_month)
        for r in series.trade_series(labelled).collect()
    }
    assert got == {
        ("Idaho_Equine_Import_c", D(2020, 1, 1)): (700, 2, 2, 350.0, "2020-01"),
        ("Idaho_Equine_Import_c", D(2020, 1, 15)): (0, 4, 1, 0.0, "2020-01"),
        ("Montana_Bovine_Export_a", D(2019, 10, 1)): (1500, 2, 2, 750.0, "2019-10"),
        ("Montana_Bovine_Export_a", D(2019, 11, 1)): (900, 3, 1, 300.0, "2019-11"),
        ("Texas_Bovine_Import_b", D(2024, 9, 30)): (700, 0, 1, 0.0, "2024-09"),
    }


def test_date_reports(trade):
    s = quality.date_range_summary(trade).first()
    assert (s.total_rows, s.null_period, s.out_of_range, s.kept, s.removed) == (16, 1, 2, 13, 3)
    assert (s.earliest_kept, s.latest_kept) == (D(2019, 10, 1), D(2024, 9, 30))
    rejects = cleaning.date_range_rejects(trade).select("period").collect()
    assert sorted(r.period for r in rejects) == [D(2019, 9, 1), D(2024, 10, 1)]


def test_null_profile_and_cleaning(trade):
    kept = cleaning.date_range_filter(trade)
    prof = {r.column_name: r.null_count for r in quality.null_profile(
        kept, ["period", "state", "value", "quantity", "animal_type", "flow_type"]).collect()}
    assert prof == {"period": 0, "state": 1, "value": 1, "quantity": 1, "animal_type": 0, "flow_type": 0}
    assert cleaning.clean_trade_rows(trade).count() == 9


def test_year_and_label_counts(trade, lookup_df, labelled):
    years = quality.sorted_report(quality.counts_by_year(cleaning.clean_trade_rows(trade)), "year").collect()
    assert [(r.year, r.row_count) for r in years] == [(2019, 3), (2020, 5), (2024, 1)]
    labels = {r.label: r.row_count for r in quality.counts_by_label(labelled).collect()}
    assert labels == {"a": 3, "b": 1, "c": 3}


def test_mapping_audits(trade, lookup_df):
    cleaned = cleaning.clean_trade_rows(trade)
    m = quality.mapping_summary(lookup.lookup_label(cleaned, lookup_df, matched=True)).first()
    assert (m.rows_before, m.retained, m.dropped, m.excluded, m.unmapped) == (9, 7, 2, 1, 1)
    assert [r.commodity for r in lookup.excluded_keys(cleaned, lookup_df).collect()] == ["C8"]
    assert [r.commodity for r in lookup.unmapped_keys(cleaned, lookup_df).collect()] == ["C9"]


def test_coverage_and_top(labelled):
    cov = series.coverage_summary(series.series_coverage(labelled)).first()
    assert (cov.total_series, cov.complete_series, cov.partial_series) == (3, 0, 3)
    assert cov.avg_months == pytest.approx(5 / 3)
    top = series.top_series(series.series_totals(labelled)).collect()
    assert [(r.series_rank, r.series_id, r.total_value) for r in top] == [
        (1, "Montana_Bovine_Export_a", 2400),
        (2, "Idaho_Equine_Import_c", 700),
        (3, "Texas_Bovine_Import_b", 700),
    ]


def test_stage_counts_reconcile(trade, lookup_df):
    s = quality.trade_stage_counts(lookup.lookup_label(trade, lookup_df, matched=True)).first()
    assert s.total_rows == s.null_period + s.out_of_range + s.in_range
    assert s.cleaned == s.labelled + s.excluded + s.unmapped
    assert (s.cleaned, s.labelled, s.series_rows) == (9, 7, 5)


def test_empty_input_gives_zero_counts_and_null_mean(trade, lookup_df):
    empty = trade.where(F.lit(False))
    labelled = lookup.drop_unlabelled(cleaning.clean_trade_rows(empty), lookup_df)
    cov = series.coverage_summary(series.series_coverage(labelled)).first()
    assert (cov.total_series, cov.avg_months, cov.complete_series, cov.partial_series) == (0, None, 0, 0)
    s = quality.date_range_summary(empty).first()
    assert (s.total_rows, s.kept, s.earliest_kept) == (0, 0, None)


def test_missing_months(labelled):
    gaps = series.series_missing_months(labelled)
    per = {r.series_id: r.n for r in gaps.groupBy("series_id").agg(F.count("*").alias("n")).collect()}
    # Montana has Oct and Nov 2019; Idaho has Jan 2020 (two dates); Texas has Sep 2024.
    assert per == {"Montana_Bovine_Export_a": 58, "Idaho_Equine_Import_c": 59, "Texas_Bovine_Import_b": 59}


def test_duplicate_lookup_keys_rejected(spark, trade):
    dup = spark.createDataFrame([("C0", "a"), ("C0", "b")], "commodity string, label string")
    with pytest.raises(ValueError):
        lookup.lookup_label(trade, dup)


def test_unit_price_rules(spark):
    from paddock.functions.columns import unit_price

    df = spark.createDataFrame([(10, 4), (10, 0), (10, -1), (10, None), (None, 2)], "v bigint, q bigint")
    got = [r.p for r in df.select(unit_price("v", "q").alias("p")).collect()]
    assert got == [2.5, 0.0, 0.0, 0.0, None]
