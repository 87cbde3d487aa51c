"""Raw extract files on disk read back to the same numbered lines, across splits."""

import os
import tempfile

import pyarrow.parquet as pq

from paddock.sources import extracts
from tests.helpers import data_dir


def test_text_files_round_trip_with_split_files(spark):
    folder = data_dir("sf0.01")
    manifest = spark.read.parquet(os.path.join(folder, "extract_files.parquet"))
    names = {r.file_id: r.file_name for r in manifest.collect()}
    lines = pq.read_table(os.path.join(folder, "trade_extract_lines.parquet")).to_pylist()
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_id"], {})[r["line_no"]] = r["line"]
    out = tempfile.mkdtemp(prefix="paddock-text-")
    for fid, ls in by_file.items():
        with open(os.path.join(out, names[fid]), "w", encoding="utf-8", newline="\n") as fh:
            fh.write("\n".join(ls[i] for i in sorted(ls)) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")  # force files to split
    try:
        got = extracts.read_text_lines(spark, out, manifest)
        assert got.rdd.getNumPartitions() > len(by_file)
        rows = {(r.file_id, r.line_no): r.line for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    # The text reader drops a byte-order mark at the start of a file (on the title line).
    want = {(r["file_id"], r["line_no"]): r["line"].lstrip("\ufeff") if r["line_no"] == 1 else r["line"]
            for r in lines}
    assert rows == want


def test_names_are_matched_by_split_and_fields_unquoted_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Title\nx,y\n"1 ""a"", b",2\n', encoding="utf-8")
    manifest = spark.createDataFrame([(7, "a.csv")], "file_id long, file_name string")
    lines = extracts.read_text_lines(spark, str(tmp_path / "a.csv"), manifest)
    fields = lines.select("file_id", "line_no", extracts.field_values().alias("f"))
    assert {(r.file_id, r.line_no): r.f for r in fields.collect()} == {(7, 1): ["Title"], (7, 2): ["x", "y"], (7, 3): ['1 "a", b', "2"]}
    plan = fields._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [step for step in plan if "line#" in step and "regexp_extract(" in step]
    assert sum(step.count("RLIKE(") for step in plan) == 1
