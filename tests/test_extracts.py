"""Extract-file parsing against Python's csv module, on invented and sample lines."""

import csv
import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from paddock.sources import extracts
from tests.helpers import data_dir

FIVE = ["Period", "Commodity", "State", "Value ($)", "Quantity"]

# Invented extract files: a title with a byte-order mark, reordered and extra header
# columns, quoted commas and quotes, suppressed values, month periods, footers, a
# blank line, an unterminated quote and a repeated line.
FILES = {
    1: ["﻿Title, with a comma", "Period,Commodity,State,Value ($),Quantity",
        '2020-01-01,"A, b",Montana,100,2', '2020-01-01,"A, b",Montana,100,2',
        '2020-02,"say ""hi""",Idaho,x,-3', "", '"Symbol legend: x = suppressed"', "Source: made up, provisional"],
    2: ["Title", "Commodity,State,Period,Quantity,Value ($)", '"C, d",Texas,2021-03-15,,5', 'C,Texas,bad-date,1'],
    3: ["Title", "Period,Commodity,State,Unit of measure,Value ($),Quantity", '2022-05-01,"open quote,Utah,Number,7,8'],
    4: ["Only a title"],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(f, i + 1, t) for f, ls in FILES.items() for i, t in enumerate(ls)]
    return spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string")


@pytest.fixture(scope="module")
def manifest(spark):
    rows = [(f, f"f{f}.csv", "Bovine", "Export", dt.datetime(2024, 1, f)) for f in FILES]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, animal_type string, flow_type string, delivered_at timestamp")


def reference_fields(line):
    return next(csv.reader([line])) if line else [""]


def test_fields_follow_csv_rules(spark, lines):
    got = {(r.file_id, r.line_no): r.f for r in lines.select("file_id", "line_no", extracts.field_values("line").alias("f")).collect()}
    for f, ls in FILES.items():
        for i, t in enumerate(ls):
            if t.count('"') % 2:
                continue
            want = [v if v != "" else None for v in reference_fields(t)]
            assert got[(f, i + 1)] == want, t


def test_header_check(manifest, lines):
    got = {r.file_id: (r.missing_columns, r.extra_columns, r.valid) for r in extracts.header_check(manifest, lines).collect()}
    assert got == {1: (0, 0, True), 2: (0, 0, True), 3: (0, 1, True), 4: (5, 0, False)}
    with pytest.raises(ValueError):
        extracts.require_valid_headers(extracts.header_check(manifest, lines))


def test_malformed_reasons(lines):
    got = {(r.file_id, r.line_no): (r.reason, r.fields) for r in extracts.malformed_lines(lines).collect()}
    assert got == {(1, 6): ("empty", 1), (1, 7): ("field_count", 1), (1, 8): ("field_count", 2),
                   (2, 4): ("field_count", 4), (3, 3): ("field_count", 2)}


def test_open_quote_with_matching_count_is_a_quote_problem(spark):
    rows = [(1, 1, "t"), (1, 2, "a,b"), (1, 3, 'x,"open')]
    df = spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string")
    got = [(r.reason, r.fields) for r in extracts.malformed_lines(df).collect()]
    assert got == [("quote", None)]


def test_typed_load(manifest, lines):
    ok = manifest.where("file_id < 4")
    rows = {(r.file_id, r.line_no): r for r in extracts.load_extracts(ok, lines).collect()}
    assert rows[(1, 3)].period == dt.date(2020, 1, 1) and rows[(1, 3)].commodity == "A, b"
    assert rows[(1, 4)].value == 100  # the repeated line stays
    assert rows[(1, 5)].period == dt.date(2020, 2, 1) and rows[(1, 5)].value is None and rows[(1, 5)].quantity == -3
    assert rows[(1, 5)].commodity == 'say "hi"'
    assert rows[(2, 3)].period == dt.date(2021, 3, 15) and rows[(2, 3)].quantity is None and rows[(2, 3)].value == 5
    assert rows[(2, 4)].period is None and rows[(2, 4)].quantity == 1 and rows[(2, 4)].value is None
    assert rows[(1, 7)].period is None and rows[(1, 7)].state is None
    assert (1, 6) not in rows and len(rows) == 8


def _brute_union(folder):
    t = pq.read_table(f"{folder}/trade_extract_lines.parquet").to_pylist()
    by_file = {}
    for r in t:
        by_file.setdefault(r["file_id"], {})[r["line_no"]] = r["line"]
    out = {}
    for f, ls in by_file.items():
        if 2 not in ls:
            continue
        names = reference_fields(ls[2])
        for n, text in ls.items():
            if n <= 2 or text == "":
                continue
            vals = reference_fields(text)
            row = []
            for col in FIVE:
                v = vals[names.index(col)] if col in names and names.index(col) < len(vals) else None
                row.append(v if v != "" else None)
            out[(f, n)] = tuple(row)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_union_matches_csv_module(spark, scale):
    folder = data_dir(scale)
    from paddock.plans import extracts as jobs

    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.union_sources(spark, folder).collect()}
    want = _brute_union(folder)
    assert got.keys() == want.keys()
    quoted = [k for k in want if got[k] != want[k]]
    # Lines with an unbalanced quote are read to the end of the line by both parsers.
    assert not quoted, quoted[:5]


def test_inferred_types(lines):
    got = {(r.file_id, r.column_name): r.inferred_type for r in extracts.infer_column_types(lines).collect()}
    assert got[(1, "Quantity")] == "bigint"
    assert got[(1, "Period")] == "string"
    assert got[(2, "Period")] == "string"
    assert got[(1, "Commodity")] == "string"
    assert re.fullmatch(r"bigint|double", got[(2, "Value ($)")])


def test_values_are_read_with_inferred_types(spark):
    text = ["title", "n,day,big,no day,rate,empty", "7,2021-02-28,99999999999999999999,2021-02-30,1.5,", "-8,2021-03-01,1,2021-02-28,2,,surplus", ",,,,"]
    lines = spark.createDataFrame([(1, i, t) for i, t in enumerate(text, 1)], "file_id long, line_no long, line string")
    got = {(r.line_no, r.column_name): r for r in extracts.inferred_values(lines).collect()}
    assert len(got) == 6 + 6 + 5
    assert [got[3, c].inferred_type for c in ("n", "day", "big", "no day", "rate", "empty")] == ["bigint", "date", "double", "string", "double", "string"]
    assert [got[i, "n"].bigint_value for i in (3, 4, 5)] == [7, -8, None]
    assert got[3, "day"].date_value.isoformat() == "2021-02-28"
    assert (got[3, "big"].double_value, got[4, "rate"].double_value) == (1e20, 2.0)
    assert (got[3, "no day"].value, got[3, "no day"].date_value) == ("2021-02-30", None)
