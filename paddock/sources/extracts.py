"""Raw trade extract files stored as numbered text lines.

Each extract file has a free-text title on line 1, a CSV header on line 2 and data
records after it. Files differ in column order and may carry extra columns, so fields
are matched to columns by header name, per file.

Lines are parsed where they are stored: a file's header is one row per file, joined to
the lines after a size check (broadcast when small), so a file holding a large share
of all lines is never gathered into one task. Fields are split by one JVM regular
expression that follows CSV quoting, without a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock import defaults
from paddock.functions.columns import parse_period, parse_whole_number
from paddock.operators.joins import join_small
from paddock.sources.tables import checkpoint_root, stored

# One CSV field, matched where a field can start (line start or just after a comma): a
# quoted field with doubled inner quotes, a quoted field left open to the end of the
# line, or unquoted text. Possessive loops keep long lines from backtracking.
FIELD_PATTERN = r'(?:^|(?<=,))("[^"]*+(?:""[^"]*+)*+"|"[^"]*+(?:""[^"]*+)*+$|[^,]*)'
# A field that is properly quoted from start to end.
CLOSED_QUOTED = r'^"[^"]*+(?:""[^"]*+)*+"$'

TITLE_LINE = 1
HEADER_LINE = 2


def raw_fields(line: str | Column) -> Column:
    """The line's fields as written (quotes kept); an empty line has one empty field."""
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(col, F.lit(FIELD_PATTERN), 1)


def _unquote_sql(f: str) -> str:
    return (
        f"CASE WHEN NOT startswith({f}, '\"') THEN {f} "
        f"WHEN {f} RLIKE '{CLOSED_QUOTED}' THEN replace(substring({f}, 2, length({f}) - 2), '\"\"', '\"') "
        f"ELSE replace(substring({f}, 2), '\"\"', '\"') END"
    )


def _unquoted_fields_sql(line: str) -> str:
    return f"transform(regexp_extract_all({line}, '{_sql_literal(FIELD_PATTERN)}', 1), f -> {_unquote_sql('f')})"


def field_values(line: str = "line") -> Column:
    """The line's field values: unquoted, with empty fields as NULL."""
    # nullif() evaluates its argument twice, so fields are unquoted before it.
    return F.expr(f"transform({_unquoted_fields_sql(f'`{line}`')}, f -> nullif(f, ''))")


def has_open_quote(line: str = "line") -> Column:
    """True when a quoted field is never closed before the end of the line."""
    return F.expr(
        f"exists(regexp_extract_all(`{line}`, '{_sql_literal(FIELD_PATTERN)}', 1), "
        f"f -> startswith(f, '\"') AND NOT f RLIKE '{CLOSED_QUOTED}')"
    )


def _sql_literal(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``header`` text and its field ``names`` (unquoted)."""
    return lines.where(F.col("line_no") == HEADER_LINE).select(
        "file_id",
        F.col("line").alias("header"),
        header_names("line").alias("names"),
    )


def header_names(header: str) -> Column:
    """Field names of a header line, unquoted."""
    return F.expr(_unquoted_fields_sql(header))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not empty."""
    return lines.where((F.col("line_no") > HEADER_LINE) & (F.col("line") != ""))


def preamble_scan(lines: DataFrame) -> DataFrame:
    """Each non-empty line after the header, paired with its file's header text.

    Title lines (with or without a byte-order mark) are dropped and nothing is parsed.
    """
    head = stored_headers(lines).select("file_id", "header")
    return join_small(data_lines(lines), head, "file_id", "inner").select("file_id", "line_no", "header", "line")


def header_check(
    manifest: DataFrame,
    lines: DataFrame,
    expected: Mapping[str, str] = defaults.EXTRACT_COLUMNS,
    head: DataFrame | None = None,
) -> DataFrame:
    """Per manifest file: header text, missing and extra column counts, validity.

    Valid means every expected column is present and no name occurs twice; column
    order does not matter. A file without a header line misses every column.
    """
    names = list(expected)
    wanted = F.array(*[F.lit(n) for n in names])
    head = headers(lines) if head is None else head
    joined = manifest.select("file_id").join(head, "file_id", "left")
    hdr = F.coalesce(F.col("names"), F.array().cast("array<string>"))
    missing = F.size(F.array_except(wanted, hdr))
    extra = F.size(F.filter(hdr, lambda n: ~F.array_contains(wanted, n)))
    return joined.select(
        "file_id",
        "header",
        missing.cast("int").alias("missing_columns"),
        extra.cast("int").alias("extra_columns"),
        ((missing == 0) & (F.size(F.array_distinct(hdr)) == F.size(hdr))).alias("valid"),
    )


def require_valid_headers(check: DataFrame, expected: Mapping[str, str] = defaults.EXTRACT_COLUMNS) -> None:
    """Fail when a file's header does not name every trade column exactly once.

    Further columns don't matter, even if their names repeat.
    """
    names = header_names("header")
    once = [F.size(names) - F.size(F.array_remove(names, want)) == 1 for want in expected]
    good = F.coalesce(reduce(and_, once), F.lit(False))
    bad = check.where(~good).select("file_id", "header").limit(5).collect()
    if bad:
        raise ValueError(f"extract files with misaligned headers: {[tuple(r) for r in bad]}")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not well-formed records, with the reason.

    Reasons, first match wins: ``empty``; ``field_count`` (differs from the header's,
    an open quote running to the end of the line); ``quote`` (a quote never closed).
    """
    head = stored_headers(lines).select("file_id", F.size("names").alias("header_fields"))
    body = lines.where(F.col("line_no") > HEADER_LINE)
    n = F.size(raw_fields("line"))
    reason = (
        F.when(F.col("line") == "", F.lit("empty"))
        .when(n != F.col("header_fields"), F.lit("field_count"))
        .when(has_open_quote("line"), F.lit("quote"))
    )
    out = join_small(body, head, "file_id", "inner").select(
        "file_id", "line_no", "line", reason.alias("reason"), n.cast("int").alias("_n")
    )
    return out.where(F.col("reason").isNotNull()).select(
        "file_id", "line_no", "line",
        F.when(F.col("reason") != "quote", F.col("_n")).alias("fields"),
        "reason",
    )


def union_by_header(
    lines: DataFrame, columns: Mapping[str, str] | None = None, head: DataFrame | None = None
) -> DataFrame:
    """Data records of all files stacked, fields aligned to columns by header name.

    ``columns`` maps header names to output names (by default the five trade columns,
    with the values kept as text). Other header columns are dropped; missing trailing
    and empty fields are NULL; duplicates are kept.
    """
    columns = columns or {
        "Period": "period_text", "Commodity": "commodity", "State": "state",
        "Value ($)": "value_text", "Quantity": "quantity_text",
    }
    head = (stored_headers(lines) if head is None else head).select(
        "file_id", *[F.array_position("names", h).alias(f"_pos{i}") for i, h in enumerate(columns)]
    )
    recs = data_lines(lines).select("file_id", "line_no", field_values("line").alias("_fields"))
    joined = join_small(recs, head, "file_id", "inner")
    return joined.select(
        "file_id", "line_no",
        *[F.get("_fields", F.col(f"_pos{i}") - 1).alias(name) for i, name in enumerate(columns.values())],
    )


def typed_trade_rows(stacked: DataFrame) -> DataFrame:
    """Typed trade columns from text: dates, whole numbers, text kept as it is."""
    return stacked.select(
        "file_id", "line_no",
        parse_period("period_text").alias("period"),
        "commodity", "state",
        parse_whole_number("value_text").alias("value"),
        parse_whole_number("quantity_text").alias("quantity"),
    )


def tag_source(lines: DataFrame, manifest: DataFrame, how: str = "left") -> DataFrame:
    """Attach each file's animal and flow tags from the manifest to its lines."""
    tags = manifest.select("file_id", "animal_type", "flow_type")
    return join_small(lines, tags, "file_id", how)


def stored_headers(lines: DataFrame) -> DataFrame:
    """Per-file headers computed once and checkpointed to the cluster's checkpoint folder.

    Finding headers reads the whole lines table; keeping the small result lets the
    header check, the broadcast size probe and the load share one pass.
    """
    checkpoint_root(lines.sparkSession)
    return headers(lines).checkpoint(eager=True)


def load_extracts(manifest: DataFrame, lines: DataFrame, check_headers: bool = True) -> DataFrame:
    """Every manifest file's records as one typed trade table tagged by animal and flow.

    Headers are checked first, so a misaligned file stops the load. Footer lines give
    rows with mostly NULL fields and repeated lines stay repeated.
    """
    head = stored_headers(lines)
    if check_headers:
        require_valid_headers(header_check(manifest, lines, head=head))
    typed = typed_trade_rows(union_by_header(lines, head=head))
    return tag_source(typed, manifest, "inner").select(
        "file_id", "line_no", "period", "commodity", "state", "value", "quantity", "animal_type", "flow_type"
    )


# Type inference -----------------------------------------------------------------------

# Candidate types, narrowest first.
INFERRED_TYPES = ("bigint", "double", "date", "timestamp")
# Casts also take spellings that are not written as their type, such as "1.5" for a whole
# number, "1d" for a double or "2021" for a date.
_WRITTEN_AS = {
    "bigint": r"^[+-]?[0-9]+$",
    "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "timestamp": r"^[0-9]{4}-[0-9]{2}(-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?)?$",
}


def _read_as(value: str, kind: str) -> Column:
    """The text column ``value`` read as ``kind``, NULL where it is not one."""
    return F.when(F.col(value).rlike(_WRITTEN_AS[kind]), F.col(value).try_cast(kind))


def _cells(lines: DataFrame) -> DataFrame:
    """One row per file, line and field: ``pos`` from 0 and the text ``value``."""
    return data_lines(lines).select("file_id", "line_no", F.posexplode(field_values("line")).alias("pos", "value"))


def infer_column_types(lines: DataFrame, head: DataFrame | None = None) -> DataFrame:
    """Per file and header column, the narrowest type that every non-empty value can be read as.

    Candidates, narrowest first: bigint, double, date, timestamp, else string (a column
    with no values is string). Values are checked where the lines are stored and only
    one flag per type and column travels to the aggregation, so a large file costs
    partial aggregates, not a gathered column. Fields beyond the header have no column.
    """
    head = (stored_headers(lines) if head is None else head).select("file_id", "names")
    flags = [F.bool_and(F.col("value").isNull() | _read_as("value", t).isNotNull()).alias(t) for t in INFERRED_TYPES]
    stats = _cells(lines).groupBy("file_id", "pos").agg(F.count("value").alias("non_null_values"), *flags)
    kind = F.lit("string")
    for t in reversed(INFERRED_TYPES):
        kind = F.when(F.col(t) & (F.col("non_null_values") > 0), F.lit(t)).otherwise(kind)
    joined = join_small(stats, head, "file_id", "inner").where(F.col("pos") < F.size("names"))
    return joined.select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("column_index"),
        F.get("names", F.col("pos")).alias("column_name"),
        kind.alias("inferred_type"),
        "non_null_values",
    )


def inferred_values(lines: DataFrame) -> DataFrame:
    """Every record's values, read with the type inferred for their file's column.

    One row per file, line and header column. ``value`` is the text; the column named after
    the inferred type, such as ``bigint_value``, has the typed value and the others are NULL.
    A string is its text. Fields that a short line lacks have no row.
    """
    # Few rows, kept so that the size check and the join don't infer them again.
    types = infer_column_types(lines, stored_headers(lines)).drop("non_null_values").checkpoint(eager=True)
    cells = _cells(lines).withColumn("column_index", (F.col("pos") + 1).cast("int")).drop("pos")
    typed = [F.when(F.col("inferred_type") == t, _read_as("value", t)).alias(f"{t}_value") for t in INFERRED_TYPES]
    joined = join_small(cells, types, ["file_id", "column_index"], "inner")
    return joined.select("file_id", "line_no", "column_index", "column_name", "inferred_type", "value", *typed)


# Raw files ----------------------------------------------------------------------------

# Last part of a path, or the name in a folder that Spark wrote for one file name.
FILE_NAME = r"/(?:file_name=)?([^/]+?)(?:/part-[^/]*)?$"


def read_text_lines(spark, path: str, manifest: DataFrame | None = None) -> DataFrame:
    """Numbered lines of every text file under ``path``, as the lines table.

    Files are read in parallel and may be split across tasks. They are scanned once, into a
    stored table, so that every later step sees the same splits. Within a split, rows keep
    file order and ``monotonically_increasing_id`` numbers them consecutively; a small
    table of splits, made once, gives each split's first line number and file, joined back by
    size-checked broadcast. No file is gathered into one task.

    With a ``manifest`` (``file_id``, ``file_name``), files are matched by base name
    and get their ``file_id``; files not in it are dropped. Without one, ``file_id``
    is NULL and ``file_path`` names the file. A file may also be a folder ``file_name=<name>``
    that Spark wrote for it. Spark's text reader drops a byte-order
    mark at the start of a file, which only touches the discarded title line.
    """
    raw = spark.read.format("text").load(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_id"),
    )
    raw = stored(raw, "text-lines")
    blocks = raw.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id")
    )
    per_file = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = blocks.select(
        "file_path", "block_start",
        # What a line's id lacks to its number in the file.
        (F.coalesce(F.sum("_n").over(per_file), F.lit(0)) + 1 - F.col("_first_id")).alias("_shift"),
    )
    # One row per split, kept so that later steps don't count the lines again, nor match names line by line.
    splits = stored(splits, "text-splits")
    if manifest is None:
        splits = splits.withColumn("file_id", F.lit(None).cast("bigint"))
    else:
        names = manifest.select("file_id", F.col("file_name").alias("_name"))
        named = splits.withColumn("_name", F.regexp_extract("file_path", FILE_NAME, 1))
        splits = join_small(named, names, "_name", "inner").drop("_name")
    return join_small(raw, splits, ["file_path", "block_start"], "inner").select(
        "file_id", "file_path", (F.col("_id") + F.col("_shift")).alias("line_no"), "line"
    )
