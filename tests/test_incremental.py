"""Merges and streams on small invented batches, compared with one batch run."""

import datetime as dt
import json
import os
import tempfile

import pytest

from paddock.operators import cleaning, lookup, series
from paddock.plans import counties, trade
from paddock.streaming import jobs
from tests.helpers import spark_rows

SCHEMA = ("source_file string, period date, commodity string, state string, value bigint, quantity bigint, "
          "animal_type string, flow_type string, loaded_at timestamp")
D, T = dt.date, dt.datetime

# Invented trade rows in three loads; the last holds a revision of a 2020 month and a
# repeat of an earlier row.
LOADS = [
    [("f", D(2020, 1, 1), "A", "Montana", 100, 2, "Bovine", "Export", T(2020, 2, 20)),
     ("f", D(2020, 2, 1), "A", "Montana", 50, 1, "Bovine", "Export", T(2020, 3, 20))],
    [("f", D(2020, 2, 1), "C", "Idaho", 70, 0, "Equine", "Import", T(2020, 4, 1)),
     ("f", D(2030, 1, 1), "A", "Idaho", 70, 1, "Equine", "Import", T(2020, 4, 1))],
    [("f", D(2020, 1, 1), "A", "Montana", 30, 1, "Bovine", "Export", T(2022, 6, 1)),
     ("f", D(2020, 2, 1), "A", "Montana", 50, 1, "Bovine", "Export", T(2022, 6, 1))],
]
LOOKUP = [("A", "a"), ("C", "c"), ("X", None)]


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="paddock-inc-")


def batch_series(spark, rows, lk):
    df = spark.createDataFrame(rows, SCHEMA)
    return series.trade_series(lookup.drop_unlabelled(cleaning.clean_trade_rows(df), lk))


def test_upsert_equals_batch(spark, work):
    lk = spark.createDataFrame(LOOKUP, "commodity string, label string")
    path = os.path.join(work, "series")
    for load in LOADS:
        trade.upsert_series(spark, path, spark.createDataFrame(load, SCHEMA), lk)
    got = trade.read_series_table(spark, path)
    want = batch_series(spark, [r for load in LOADS for r in load], lk)
    assert spark_rows(got) == spark_rows(want)
    assert got.groupBy("period", "state", "animal_type", "flow_type", "label").count().where("count > 1").count() == 0


def test_stream_restart_neither_loses_nor_repeats(spark, work):
    lk = spark.createDataFrame(LOOKUP, "commodity string, label string")
    source, table, ckpt = (os.path.join(work, n) for n in ("source", "series", "ckpt"))
    schema = spark.createDataFrame([], SCHEMA).schema
    for i, load in enumerate(LOADS):
        spark.createDataFrame(load, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        if i in (0, 2):  # stop after the first load, resume after the third
            jobs.series_stream(spark, source, schema, lk, table, ckpt).awaitTermination()
    got = trade.read_series_table(spark, table)
    want = batch_series(spark, [r for load in LOADS for r in load], lk)
    assert spark_rows(got) == spark_rows(want)
    # Running again with nothing new changes nothing.
    jobs.series_stream(spark, source, schema, lk, table, ckpt).awaitTermination()
    assert spark_rows(trade.read_series_table(spark, table)) == spark_rows(want)


def _response(rid, requested, records):
    return (rid, requested, 200, "q", json.dumps({"data": records}))


def _rec(county, value, load_time):
    return {"source_desc": "CENSUS", "agg_level_desc": "COUNTY", "year": "2022", "commodity_desc": "CATTLE",
            "short_desc": "CATTLE, INCL CALVES - INVENTORY", "domain_desc": "TOTAL", "state_name": "TEXAS",
            "state_ansi": "48", "county_ansi": county, "Value": value, "load_time": load_time}


def test_latest_revision_merge(spark, work):
    schema = "response_id bigint, requested_at timestamp, http_status int, query string, body string"
    # Invented responses: a county revised later, a tie on load time settled by the
    # later request, and a record without a county code.
    first = [_response(1, T(2023, 1, 1), [_rec("1", "10", "2023-01-01 00:00:00.000"),
                                          _rec("2", "20", "2023-01-01 00:00:00.000"), _rec(None, "5", "x")])]
    second = [_response(2, T(2023, 6, 1), [_rec("001", "11", "2023-05-01 00:00:00.000"),
                                           _rec("2", "21", "2023-01-01 00:00:00.000")]),
              _response(3, T(2023, 2, 1), [_rec("1", "9", "2022-12-01 00:00:00.000")])]
    path = os.path.join(work, "latest")
    for batch in (first, second):
        counties.merge_latest_inventory(spark, path, counties.revision_records(spark.createDataFrame(batch, schema)))
    got = {r.geoid: (r.value, r.response_id) for r in counties.read_latest_inventory(spark, path).collect()}
    assert got == {"48001": (11.0, 2), "48002": (21.0, 2)}


def test_extract_stream_loads_each_file_once(spark, work):
    from paddock.sources import extracts

    # Invented extract files: two land, the stream stops, a third lands and it resumes.
    files = {
        1: ["Title", "Period,Commodity,State,Value ($),Quantity", '2020-01-01,"A, b",Montana,10,1'],
        2: ["Title", "Commodity,State,Period,Quantity,Value ($)", "A,Idaho,2020-02,2,20", "A,Idaho,2020-02,2,20"],
        3: ["Title", "Period,Commodity,State,Value ($),Quantity", "2021-05-01,C,Utah,x,3", ""],
    }
    schema = "file_id bigint, line_no bigint, line string"
    manifest = spark.createDataFrame(
        [(f, f"f{f}.csv", "Bovine", "Import", T(2024, 1, f)) for f in files],
        "file_id bigint, file_name string, animal_type string, flow_type string, delivered_at timestamp")
    source, table, ckpt = (os.path.join(work, n) for n in ("source", "typed", "ckpt"))
    lines_schema = spark.createDataFrame([], schema).schema
    for group in ([1, 2], [3]):
        rows = [(f, i + 1, t) for f in group for i, t in enumerate(files[f])]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        jobs.extract_stream(spark, source, lines_schema, manifest, table, ckpt).awaitTermination()
    got = jobs.read_appended(spark, table)
    every = spark.createDataFrame([(f, i + 1, t) for f in files for i, t in enumerate(files[f])], schema)
    assert spark_rows(got.select(*extracts.load_extracts(manifest, every).columns)) == spark_rows(
        extracts.load_extracts(manifest, every))
    assert got.count() == 4


def test_inventory_stream_joins_and_lists_empty_responses(spark, work):
    schema = "response_id bigint, requested_at timestamp, http_status int, query string, body string"
    square = [[[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]]]
    boundaries = spark.createDataFrame(
        [("48001", "48", "001", "One", square), ("02001", "02", "001", "Far", square)],
        "geoid string, statefp string, countyfp string, name string, geometry array<array<array<struct<x:double,y:double>>>>")
    batches = [
        [_response(1, T(2023, 1, 1), [_rec("1", "1,000", "t"), _rec("1", "(D)", "t")]),
         (2, T(2023, 1, 2), 400, "q", '{"error":["bad"]}')],
        [_response(3, T(2023, 2, 1), [_rec("1", "5", "t")]), (4, T(2023, 2, 2), 200, "q", '{"data":[]}')],
    ]
    source, table, empty, ckpt = (os.path.join(work, n) for n in ("src", "joined", "empty", "ckpt"))
    sschema = spark.createDataFrame([], schema).schema
    for batch in batches:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(source)
        jobs.county_inventory_stream(spark, source, sschema, boundaries, table, empty, ckpt).awaitTermination()
    joined = sorted((r.geoid, r.value) for r in jobs.read_appended(spark, table).collect())
    assert joined == [("48001", 5.0), ("48001", 1000.0)]
    listed = sorted((r.response_id, r.reason) for r in jobs.read_appended(spark, empty).collect())
    assert listed == [(2, "missing"), (4, "empty")]
