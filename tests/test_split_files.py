"""An extract file that arrives in pieces loses no line. All lines are made up for the test."""

from paddock.sources.extracts import load_extracts
from paddock.streaming.jobs import extract_stream, read_appended


def test_lines_arrive_before_and_after_their_header(spark, tmp_path):
    manifest = spark.createDataFrame([(1, "Bovine", "Export"), (2, "Equine", "Import")], "file_id long, animal_type string, flow_type string")
    head = "Period,Commodity,State,Value ($),Quantity"
    rows = [(f, n, "title" if n == 1 else head if n == 2 else f"2021-0{n}-01,c,s,{n},{f}") for f in (1, 2) for n in range(1, 8)]
    schema = "file_id long, line_no long, line string"
    batches = [
        [r for r in rows if r[:2] in {(1, 1), (1, 2), (1, 3), (2, 5)}],
        [r for r in rows if r[:2] in {(1, 4), (1, 5), (2, 6)}],
        [r for r in rows if r[:2] in {(1, 6), (1, 7), (2, 1), (2, 2), (2, 3), (2, 4)}],
        [r for r in rows if r[:2] == (2, 7)],
    ]
    source, table, progress = (f"{tmp_path}/{x}" for x in ("source", "table", "progress"))
    for batch in batches:
        # Each run starts again from the stored progress.
        lines = spark.createDataFrame(batch, schema)
        lines.write.mode("append").parquet(source)
        extract_stream(spark, source, lines.schema, manifest, table, progress).awaitTermination()
    want = load_extracts(manifest, spark.createDataFrame(rows, schema))
    got = read_appended(spark, table).select(*want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.count() == 10
