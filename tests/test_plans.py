"""Physical plans: the shape each job should have at any scale."""

import contextlib
import io
import re

import pytest

from paddock.plans import counties, extracts, trade
from tests.helpers import data_dir


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def nodes(text: str, name: str) -> int:
    """Operators named ``name`` in the plan's numbered details."""
    return len(re.findall(rf"^\(\d+\) {name}\s*$", text, flags=re.M))


def shuffles(text: str) -> int:
    return nodes(text, "Exchange")


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_series_has_one_shuffle_a_broadcast_lookup_and_pushed_filters(spark, folder):
    text = plan(trade.trade_series_table(spark, folder))
    assert shuffles(text) == 1
    assert "BroadcastHashJoin" in text
    assert "PythonUDF" not in text and "EvalPython" not in text
    scan = text[text.index("trade_records.parquet"):]
    assert "GreaterThanOrEqual(period,2019-10-01)" in scan and "LessThanOrEqual(period,2024-09-30)" in scan
    read = re.search(r"ReadSchema: (struct<[^\n]*>)", scan).group(1)
    assert "source_file" not in read and "loaded_at" not in read


def test_extract_load_is_map_only(spark, folder):
    text = plan(extracts.manifest_load(spark, folder))
    assert shuffles(text) == 0
    assert nodes(text, "BroadcastHashJoin") == 2
    assert "EvalPython" not in text


def test_county_join_is_map_only(spark, folder):
    text = plan(counties.county_inventory(spark, folder))
    assert shuffles(text) == 0 and "BroadcastHashJoin" in text


def test_stage_counts_one_scan(spark, folder):
    text = plan(trade.trade_stage_counts(spark, folder))
    assert nodes(text, "Scan parquet") == 2  # trade rows and the lookup, once each


def test_series_sums_are_combined_before_the_shuffle(spark, folder):
    text = plan(trade.trade_series_table(spark, folder))
    partial = text.index("partial_sum(value")
    exchange = re.search(r"^\(\d+\) Exchange\s*$", text, flags=re.M).start()
    assert partial < exchange


def test_latest_revision_uses_map_side_maximum(spark):
    from paddock.operators.inventory import latest_revision

    df = spark.createDataFrame([("k", "t1", 1), ("k", "t2", 2)], "key string, load_time string, v int")
    text = plan(latest_revision(df, ["key"], ["load_time"]))
    assert "partial_max" in text and "Window" not in text
