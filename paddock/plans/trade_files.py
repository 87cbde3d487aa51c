"""The whole trade job from CSV files on disk: series table, reports and one summary of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import trade
from paddock.sources import extracts
from paddock.sources.tables import new_work_dir


def run_summary(cube: DataFrame, outputs: dict[str, DataFrame]) -> DataFrame:
    """The job's figures as rows of ``report``, ``item`` and ``amount``.

    ``rows`` counts loaded, clean and labelled rows, series rows and series; ``year`` and ``label`` count
    clean and labelled rows; ``unmapped`` and ``excluded`` count clean rows of each commodity that
    the lookup lacks or excludes; ``top_series`` has the highest total values.
    """
    n = F.sum("n")
    clean = trade.cleaned_cells(cube)
    labelled, unlabelled = clean.where("label is not null"), clean.where("label is null")

    def rows(df: DataFrame, report: str, item: Column | str, amount: Column | str) -> DataFrame:
        item, amount = (F.col(c) if isinstance(c, str) else c for c in (item, amount))
        amount = F.coalesce(amount, F.lit(0)).cast("bigint").alias("amount")
        return df.select(F.lit(report).alias("report"), item.cast("string").alias("item"), amount)

    size = outputs["series_cardinality"]
    parts = [
        rows(cube.agg(n.alias("n")), "rows", F.lit("loaded"), "n"),
        rows(clean.agg(n.alias("n")), "rows", F.lit("clean"), "n"),
        rows(labelled.agg(n.alias("n")), "rows", F.lit("labelled"), "n"),
        rows(size, "rows", F.lit("series_rows"), "series_rows"),
        rows(size, "rows", F.lit("series"), "distinct_series"),
        rows(outputs["counts_by_year"], "year", "year", "row_count"),
        rows(outputs["counts_by_label"], "label", "label", "row_count"),
        rows(unlabelled.where(~F.col("_in_lookup")).groupBy("commodity").agg(n.alias("n")), "unmapped", "commodity", "n"),
        rows(unlabelled.where("_in_lookup").groupBy("commodity").agg(n.alias("n")), "excluded", "commodity", "n"),
        rows(outputs["top_series"], "top_series", "series_id", "total_value"),
    ]
    return reduce(DataFrame.unionByName, parts)


def run_from_files(
    spark: SparkSession, files: str, manifest: DataFrame, lookup_table: DataFrame, output: str | None = None
) -> DataFrame:
    """Run the trade job on the CSV files under ``files`` and return its summary.

    ``manifest`` gives each file's name and its animal and flow tags. The job fails on a header that
    does not name the five trade columns. ``output`` (a new folder by default) receives the series
    table, every report and the summary, each replacing an earlier one.
    """
    output = output or new_work_dir(spark, "trade_run")
    lines = extracts.read_text_lines(spark, files, manifest).drop("file_path")
    cube = trade.stored_cube(extracts.load_extracts(manifest, lines), lookup_table)
    outputs = trade.reports_from_cube(cube)
    trade.write_job_outputs(outputs | {"summary": run_summary(cube, outputs)}, output)
    return spark.read.parquet(f"{output}/_reports/summary")
