"""Values survive being written: exact CSV text, empty series tables, headers with further columns.

All values are made up for the tests.
"""

import pytest

from paddock.plans import trade
from paddock.sources import extracts


def test_series_table_without_rows_is_empty(spark, tmp_path, sf001):
    series = trade.trade_series_table(spark, sf001).limit(0)
    trade.write_series_table(series, f"{tmp_path}/series")
    assert trade.read_series_table(spark, f"{tmp_path}/series").count() == 0


def test_repeated_further_columns_do_not_stop_a_load(spark):
    good = "Period,Commodity,State,Value ($),Quantity"
    manifest = spark.createDataFrame([(1,)], "file_id long")

    def check(header):
        lines = spark.createDataFrame([(1, 2, header)], "file_id long, line_no long, line string")
        extracts.require_valid_headers(extracts.header_check(manifest, lines))

    check(f"{good},Note,Note")
    for bad in (f"{good},State", "Period,Commodity,State,Quantity,Note"):
        with pytest.raises(ValueError):
            check(bad)
