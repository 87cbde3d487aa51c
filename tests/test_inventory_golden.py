"""County inventory steps on small invented responses and counties."""

import json

import pytest

from paddock.operators import inventory
from paddock.sources import responses

COUNTIES = ["01001", "02020", "11001", "30101", "48111", "72001"]
SLICE = {
    "source_desc": "CENSUS", "agg_level_desc": "COUNTY", "year": "2022", "commodity_desc": "CATTLE",
    "short_desc": "CATTLE, INCL CALVES - INVENTORY", "domain_desc": "TOTAL",
}


def record(state_name, state, county, value, **over):
    rec = dict(SLICE, state_name=state_name, state_ansi=state, county_ansi=county, Value=value,
               load_time="2023-01-01 00:00:00.000")
    rec.update(over)
    return rec


# Invented API responses: separators, unpadded codes, an excluded state, a withheld
# count, a state-level key and one record of another year.
RECORDS = [
    record("MONTANA", "30", "101", "12,345"),
    record("ALABAMA", "1", "1", "900"),
    record("ALASKA", "02", "020", "50"),
    record("TEXAS", "48", "111", "(D)"),
    record("TEXAS", "48", "", "77"),
    record("TEXAS", "48", "111", "5", year="2017"),
]


@pytest.fixture(scope="module")
def counties(spark):
    square = [[[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)]]]
    rows = [(g, g[:2], g[2:], f"County {g}", square) for g in COUNTIES]
    return spark.createDataFrame(
        rows, "geoid string, statefp string, countyfp string, name string, "
        "geometry array<array<array<struct<x:double,y:double>>>>")


@pytest.fixture(scope="module")
def saved(spark):
    bodies = [json.dumps({"data": RECORDS}), "{}", json.dumps({"data": []}), '{"error":["bad"]}', "not json"]
    rows = [(i + 1, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id bigint, body string")


def test_records_and_empty_reasons(spark, saved):
    recs = responses.response_records(saved)
    assert recs.count() == 6
    assert [r.record_no for r in recs.orderBy("record_no").collect()] == [1, 2, 3, 4, 5, 6]
    withts = saved.selectExpr("response_id", "timestamp'2024-01-01 00:00:00' as requested_at",
                              "200 as http_status", "body")
    reasons = {r.response_id: r.reason for r in responses.empty_responses(withts).collect()}
    assert reasons == {2: "missing", 3: "empty", 4: "missing", 5: "invalid"}


def test_join_keeps_contiguous_numeric_matches(counties, saved):
    clean = inventory.clean_inventory(responses.response_records(saved))
    assert clean.count() == 4
    kept = inventory.exclude_codes(counties)
    assert sorted(r.geoid for r in kept.collect()) == ["01001", "11001", "30101", "48111"]
    joined = inventory.boundary_attribute_join(kept, clean)
    assert sorted((r.geoid, r.value) for r in joined.collect()) == [("01001", 900.0), ("30101", 12345.0)]
    unmatched = {r.geoid: r.records for r in inventory.unmatched_geoids(clean, counties).collect()}
    assert unmatched == {"48000": 1}


def test_no_records_fails(spark):
    for body in ["{}", '{"data": []}']:
        saved = spark.createDataFrame([(1, body)], "response_id bigint, body string")
        with pytest.raises(ValueError):
            responses.require_records(responses.response_records(saved))


def test_number_parsing(spark):
    from paddock.functions.columns import parse_grouped_number

    texts = ["12,345", " 7 ", "(D)", "(Z)", "", "NaN", "inf", "12d", "-3.5", "1,2,3", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_grouped_number("t").alias("v")).collect()]
    assert got == [12345.0, 7.0, None, None, None, None, None, None, -3.5, 123.0, None]


def test_geoid_padding(spark):
    from paddock.functions.columns import build_geoid

    df = spark.createDataFrame([("1", "1"), ("48", ""), ("48", "1234"), (None, "1"), ("1", None)], "s string, c string")
    got = [r.g for r in df.select(build_geoid("s", "c").alias("g")).collect()]
    assert got == ["01001", "48000", "481234", None, None]


def test_deny_list_keeps_null_codes(spark):
    df = spark.createDataFrame([("02",), (None,), ("30",)], "statefp string")
    assert sorted((r.statefp for r in inventory.exclude_codes(df).collect()), key=str) == ["30", None]


def test_latest_revision_prefers_newer_load(spark):
    rows = [("k", "2023-01-01 00:00:00.000", 1, "old"), ("k", "2024-01-01 00:00:00.000", 1, "new"),
            ("k", "2024-01-01 00:00:00.000", 1, "new"), ("j", None, 2, "only")]
    df = spark.createDataFrame(rows, "key string, load_time string, response_id bigint, v string")
    got = {r.key: r.v for r in inventory.latest_revision(df, ["key"], ["load_time", "response_id"]).collect()}
    assert got == {"k": "new", "j": "only"}
