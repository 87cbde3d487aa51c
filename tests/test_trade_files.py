"""The trade job from CSV files on disk, split over several tasks. All lines are made up for the test."""

import os

import pytest

from paddock import __main__ as cli
from tests.helpers import spark_rows

HEAD = "Period,Commodity,State,Value ($),Quantity"
FILES = {
    "cattle_out.csv": ["﻿Title, with a comma", HEAD, *[f'2020-0{m},"K, live",Idaho,{100 * m},{m}' for m in range(1, 10)] * 40, "", "Source: none"],
    "cattle_in.csv": ["Title", "Quantity,State,Commodity,Extra,Period,Value ($)", ",Idaho,\"K, live\",e,2021-03-15,7", "1,Idaho,X,e,2021-03-15,8",
                      "1,Idaho,Z,e,2021-03-15,9", "1,Idaho,,e,2021-03-15,9", "1,Idaho,\"K, live\",e,2018-03-15,7", "1,Idaho,\"K, live\",e,2021-03-15,x"],
}


@pytest.fixture
def tables(spark, tmp_path):
    os.mkdir(tmp_path / "files")
    for name, lines in FILES.items():
        (tmp_path / "files" / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    manifest = [(1, "cattle_out.csv", "Bovine", "Export"), (2, "cattle_in.csv", "Bovine", "Import")]
    spark.createDataFrame(manifest, "file_id long, file_name string, animal_type string, flow_type string").write.parquet(f"{tmp_path}/extract_files.parquet")
    spark.createDataFrame([("K, live", "calf"), ("X", None)], "commodity string, label string").write.parquet(f"{tmp_path}/commodity_lookup.parquet")
    return str(tmp_path)


def test_run_reports_every_figure(spark, tables):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        cli.main(["trade-run", "--files", f"{tables}/files", "--tables", tables, "--output", f"{tables}/out"])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {
        ("rows", "loaded", 367), ("rows", "clean", 364), ("rows", "labelled", 361), ("rows", "series_rows", 10), ("rows", "series", 2),
        ("year", "2020", 360), ("year", "2021", 4), ("label", "calf", 361), ("unmapped", "Z", 1), ("unmapped", None, 1), ("excluded", "X", 1),
        ("top_series", "Idaho_Bovine_Export_calf", 180_000), ("top_series", "Idaho_Bovine_Import_calf", 7),
    }
    assert dict(spark_rows(spark.read.parquet(f"{tables}/out/_reports/summary"))) == dict.fromkeys(want, 1)
    assert spark.read.parquet(f"{tables}/out/series").count() == 10
    assert {"null_profile", "coverage_summary", "top_series", "series_cardinality"} <= set(os.listdir(f"{tables}/out/_reports"))


def test_a_misaligned_header_stops_the_run(spark, tables):
    with open(f"{tables}/files/cattle_in.csv", "w", encoding="utf-8") as f:
        f.write("Title\nPeriod,Commodity,State,Quantity\n2020-01,X,Idaho,1\n")
    with pytest.raises(ValueError, match="misaligned"):
        cli.main(["trade-run", "--files", f"{tables}/files", "--tables", tables, "--output", f"{tables}/out"])
