"""Jobs over raw trade extract files: scanning, validation, loading and the series.

Loading is a map-only job over the lines: per-file headers and manifest tags are small
tables joined by broadcast after a size check. Only the series aggregation shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import cleaning, lookup, series
from paddock.plans.trade import commodity_lookup, read_series_table, write_series_table
from paddock.sources import extracts
from paddock.sources.tables import new_work_dir, read_table

LOADED_COLUMNS = ("file_id", "line_no", "period", "commodity", "state", "value", "quantity", "animal_type", "flow_type")


def extract_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "trade_extract_lines")


def extract_manifest(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "extract_files")


def csv_preamble_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Data lines with their file's header, title lines dropped."""
    return extracts.preamble_scan(extract_lines(spark, tables))


def csv_inferred_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Values of every record, with column names from each file's header and types its values fit."""
    return extracts.inferred_values(extract_lines(spark, tables))


def extract_header_check(spark: SparkSession, tables: str) -> DataFrame:
    """Each manifest file's header checked against the five trade columns."""
    return extracts.header_check(extract_manifest(spark, tables), extract_lines(spark, tables))


def extract_malformed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that are not well-formed records, with the reason."""
    return extracts.malformed_lines(extract_lines(spark, tables))


def tag_source(spark: SparkSession, tables: str) -> DataFrame:
    """Every line with its file's animal and flow tags."""
    return extracts.tag_source(extract_lines(spark, tables), extract_manifest(spark, tables)).select(
        "file_id", "line_no", "line", "animal_type", "flow_type"
    )


def union_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Records of all files stacked by header name, values as text."""
    return extracts.union_by_header(extract_lines(spark, tables))


def manifest_load(spark: SparkSession, tables: str) -> DataFrame:
    """Every manifest file loaded as one typed, tagged trade table."""
    return extracts.load_extracts(extract_manifest(spark, tables), extract_lines(spark, tables))


def trade_extract_ingest(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Load all extract files and write the typed table, replacing earlier output.

    The write overwrites, so a rerun after a stop leaves one copy of each row.
    """
    output = output or new_work_dir(spark, "trade_extract_ingest")
    manifest_load(spark, tables).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output).select(*LOADED_COLUMNS)


def series_from_extracts_table(spark: SparkSession, tables: str) -> DataFrame:
    """The monthly series built straight from the extract files (lazy)."""
    loaded = manifest_load(spark, tables)
    labelled = lookup.drop_unlabelled(cleaning.clean_trade_rows(loaded), commodity_lookup(spark, tables))
    return series.trade_series(labelled)


def trade_series_from_extracts(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Build the series from extract files, write it, and return it read back."""
    output = output or new_work_dir(spark, "trade_series_from_extracts")
    write_series_table(series_from_extracts_table(spark, tables), output)
    return read_series_table(spark, output)


def load_extract_files(spark: SparkSession, files: str, tables: str) -> DataFrame:
    """Load raw extract files from a folder (not the lines table) as the typed table.

    ``files`` holds the CSV files named in the manifest of ``tables``; they are read as
    numbered lines in parallel and loaded exactly like the lines table.
    """
    manifest = extract_manifest(spark, tables)
    lines = extracts.read_text_lines(spark, files, manifest).drop("file_path")
    return extracts.load_extracts(manifest, lines)
