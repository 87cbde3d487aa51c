"""Data-quality reports of the trade job.

Each report is one aggregation returned as a lazy DataFrame, so a caller pays only for
the reports it asks for and several scalar audits share one scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import defaults
from paddock.functions.columns import in_date_range, loose_text, series_id


def date_audit(df: DataFrame, period: str = "period") -> DataFrame:
    """All rows and rows without a period, before any filtering."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(period).isNull()).alias("null_period"),
    )


def date_range_summary(
    df: DataFrame,
    start: _dt.date = defaults.ANALYSIS_START,
    end: _dt.date = defaults.ANALYSIS_END,
    period: str = "period",
) -> DataFrame:
    """Rows kept, out of range, without period and removed; earliest and latest kept date.

    ``removed`` is all rows less the kept ones, so it includes NULL periods.
    """
    p = F.col(period)
    inside = in_date_range(p, start, end)
    return (
        df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(inside).alias("kept"),
            F.count_if(p.isNotNull() & ~inside).alias("out_of_range"),
            F.count_if(p.isNull()).alias("null_period"),
            F.min(F.when(inside, p)).alias("earliest_kept"),
            F.max(F.when(inside, p)).alias("latest_kept"),
        )
        .withColumn("removed", F.col("total_rows") - F.col("kept"))
        .select("total_rows", "kept", "out_of_range", "null_period", "removed", "earliest_kept", "latest_kept")
    )


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL count per column as rows ``(column_name, null_count)``, zeros included."""
    columns = list(df.columns if columns is None else columns)
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    pairs = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', c{i}" for i, c in enumerate(columns))
    return wide.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, null_count)")


def counts_by_year(df: DataFrame, period: str = "period") -> DataFrame:
    """Rows per calendar year of ``period``."""
    return df.groupBy(F.year(period).alias("year")).agg(F.count(F.lit(1)).alias("row_count"))


def sorted_report(report: DataFrame, key: str, limit: int | None = None) -> DataFrame:
    """A report sorted by its key, ascending, optionally cut to its first rows."""
    out = report.orderBy(F.col(key).asc())
    return out if limit is None else out.limit(limit)


def counts_by_label(labelled: DataFrame, label: str = "label") -> DataFrame:
    """Labelled rows per label."""
    return labelled.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))


def mapping_summary(marked: DataFrame, label: str = "label", matched: str = "_in_lookup") -> DataFrame:
    """Rows before labelling, retained, dropped, and the dropped split into excluded and
    unmapped. ``marked`` comes from ``lookup_label(..., matched=True)``."""
    lab, hit = F.col(label), F.col(matched)
    return (
        marked.agg(
            F.count(F.lit(1)).alias("rows_before"),
            F.count_if(lab.isNotNull()).alias("retained"),
            F.count_if(hit & lab.isNull()).alias("excluded"),
            F.count_if(~hit).alias("unmapped"),
        )
        .withColumn("dropped", F.col("rows_before") - F.col("retained"))
        .select("rows_before", "retained", "dropped", "excluded", "unmapped")
    )


def trade_stage_counts(
    marked: DataFrame,
    start: _dt.date = defaults.ANALYSIS_START,
    end: _dt.date = defaults.ANALYSIS_END,
    label: str = "label",
    matched: str = "_in_lookup",
) -> DataFrame:
    """Row counts through the cleaning chain in one pass over labelled-or-not rows.

    ``marked`` is the raw trade table passed through ``lookup_label(..., matched=True)``.
    The laws total = NULL + out of range + in range and cleaned = labelled + excluded +
    unmapped hold by construction.
    """
    p = F.col("period")
    inside = in_date_range(p, start, end)
    q = F.coalesce(F.col("quantity"), F.lit(0))
    cleaned = (
        inside
        & F.col("state").isNotNull()
        & F.col("value").isNotNull()
        & F.col("animal_type").isNotNull()
        & F.col("flow_type").isNotNull()
        & (F.col("value") >= 0)
        & (q >= 0)
    )
    labelled = cleaned & F.col(label).isNotNull()
    key = F.struct(*[F.col(c) for c in defaults.SERIES_KEYS])
    return marked.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(p.isNull()).alias("null_period"),
        F.count_if(p.isNotNull() & ~inside).alias("out_of_range"),
        F.count_if(inside).alias("in_range"),
        F.count_if(cleaned).alias("cleaned"),
        F.count_if(labelled).alias("labelled"),
        F.count_if(cleaned & F.col(matched) & F.col(label).isNull()).alias("excluded"),
        F.count_if(cleaned & ~F.col(matched)).alias("unmapped"),
        F.count_distinct(F.when(labelled, key)).alias("series_rows"),
    )


def duplicate_rows_report(df: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once, with their number of copies.

    All columns are compared and NULL equals NULL, as in ``GROUP BY``.
    """
    cols = df.columns
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def approx_distinct_series(labelled: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated number of distinct series ids, from a mergeable HLL sketch.

    Sketches are built per partition and merged, so no row is shuffled; with
    ``lg_k=14`` the relative standard error is about 0.8 %, and small counts are exact.
    """
    return labelled.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(series_id(), lg_k)).alias("approx_distinct_series")
    )


def approx_distinct_by_group(
    df: DataFrame, keys: Sequence[str], column: str, name: str, lg_k: int = 14
) -> DataFrame:
    """Estimated number of distinct non-NULL values of ``column`` per group."""
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k)).alias(name)
    )


def approx_unit_price_quantiles(
    labelled: DataFrame,
    percentiles: Sequence[float] = (0.5, 0.9),
    accuracy: int = 10_000,
    label: str = "label",
) -> DataFrame:
    """Per label, exact count of priced rows and approximate price percentiles.

    Price is value over quantity for rows with a positive quantity. The percentile
    sketch returns values that occur in the data, with a rank error near
    ``1 / accuracy`` of the group's size, and merges map-side like a sum.
    """
    priced = labelled.where(F.col("quantity") > 0).withColumn(
        "price", F.col("value").cast("double") / F.col("quantity").cast("double")
    )
    names = [f"p{int(round(p * 100))}" for p in percentiles]
    out = priced.groupBy(label).agg(
        F.count(F.lit(1)).alias("rows_priced"),
        F.percentile_approx("price", list(percentiles), accuracy).alias("_q"),
    )
    return out.select(label, "rows_priced", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def text_variants(df: DataFrame, column: str, canonical: str) -> DataFrame:
    """Spellings of ``column`` that differ from the dominant spelling of the same
    loosely folded text (case, padding, invisible characters, unusual spaces).

    The dominant spelling is the one with most rows, ties to the smallest text. Rows
    are counted per spelling first, so only distinct spellings are grouped again.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    folded = counts.withColumn("_loose", loose_text(column))
    best = folded.groupBy("_loose").agg(
        F.min(F.struct((-F.col("row_count")).alias("_n"), F.col(column).alias(column))).alias("_best")
    )
    return (
        folded.join(best, "_loose", "inner")
        .withColumn(canonical, F.col(f"_best.{column}"))
        .where(F.col(column) != F.col(canonical))
        .select(column, canonical, "row_count")
    )
