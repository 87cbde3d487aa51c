"""Monthly trading series: aggregation, ids, totals, coverage, previews and gaps.

A series is one (state, animal type, flow type, label); a series row is one series and
period. Aggregations are plain ``groupBy``s: Spark combines partial sums map-side, so a
hot state such as one holding a tenth of all rows costs no more than any other key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock import defaults
from paddock.functions.columns import ratio_or_zero, series_id, year_month

SERIES_COLUMNS = (
    "year_month", "period", "state", "animal_type", "flow_type", "label",
    "total_value", "total_quantity", "num_transactions",
)
TRADE_SERIES_COLUMNS = SERIES_COLUMNS + ("avg_unit_price", "series_id")


def time_features(df: DataFrame, period: str = "period") -> DataFrame:
    """Add ``year``, ``month`` and ``year_month`` (``yyyy-MM``) taken from ``period``."""
    return df.withColumns(
        {
            "year": F.year(period),
            "month": F.month(period),
            "year_month": year_month(period),
        }
    )


def monthly_series(labelled: DataFrame) -> DataFrame:
    """One row per series key and period: value and quantity sums and a row count.

    Mid-month dates are their own periods; callers wanting calendar months truncate the
    period first.
    """
    return (
        labelled.groupBy(*defaults.SERIES_KEYS)
        .agg(
            F.sum("value").alias("total_value"),
            F.sum("quantity").alias("total_quantity"),
            F.count(F.lit(1)).alias("num_transactions"),
        )
        .withColumn("year_month", year_month("period"))
        .select(*SERIES_COLUMNS)
    )


def with_price_and_id(series: DataFrame) -> DataFrame:
    """Add ``avg_unit_price`` (a ratio of sums, 0.0 for zero quantity) and ``series_id``."""
    return series.withColumns(
        {
            "avg_unit_price": ratio_or_zero("total_value", "total_quantity"),
            "series_id": series_id(),
        }
    ).select(*TRADE_SERIES_COLUMNS)


def trade_series(labelled: DataFrame) -> DataFrame:
    """The series table: monthly sums, transaction count, unit price and series id."""
    return with_price_and_id(monthly_series(labelled))


def series_ids(labelled: DataFrame) -> DataFrame:
    """Distinct series keys of labelled rows, with their id beside them."""
    parts = list(defaults.SERIES_ID_PARTS)
    return labelled.select(*parts).distinct().withColumn("series_id", series_id(parts))


def series_totals(labelled: DataFrame) -> DataFrame:
    """Total value per series id over all its rows."""
    return labelled.groupBy(series_id().alias("series_id")).agg(F.sum("value").alias("total_value"))


def series_keys_rows(labelled: DataFrame) -> DataFrame:
    """Distinct series rows (series keys and period) with the series id."""
    return labelled.select(*defaults.SERIES_KEYS).distinct().withColumn("series_id", series_id())


def series_coverage(labelled: DataFrame) -> DataFrame:
    """Number of series rows per series id; this counts rows, not distinct months."""
    return series_keys_rows(labelled).groupBy("series_id").agg(F.count(F.lit(1)).alias("num_months"))


def months_in_range(start: _dt.date, end: _dt.date) -> int:
    """Number of calendar months from ``start`` to ``end``, both included."""
    return (end.year - start.year) * 12 + end.month - start.month + 1


def coverage_summary(
    coverage: DataFrame,
    start: _dt.date = defaults.ANALYSIS_START,
    end: _dt.date = defaults.ANALYSIS_END,
) -> DataFrame:
    """Number of series, mean rows per series, series with exactly the range's months.

    Mean is NULL and counts are zero when there are no series.
    """
    expected = months_in_range(start, end)
    return coverage.agg(
        F.count(F.lit(1)).alias("total_series"),
        F.avg("num_months").cast("double").alias("avg_months"),
        F.count_if(F.col("num_months") == expected).alias("complete_series"),
        F.count_if(F.col("num_months") != expected).alias("partial_series"),
    )


def series_cardinality(labelled: DataFrame) -> DataFrame:
    """Number of series rows and the exact number of distinct series ids."""
    return series_keys_rows(labelled).agg(
        F.count(F.lit(1)).alias("series_rows"),
        F.count_distinct("series_id").alias("distinct_series"),
    )


def top_series(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` series with the greatest total value, ties broken by id, ranked 1..k.

    Sort and limit plan as one top-k; ranking happens on the ``k`` rows left.
    """
    order = [F.col("total_value").desc(), F.col("series_id").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("series_rank"),
        "series_id",
        "total_value",
    )


def earliest_rows(series: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` series rows by period, then series id."""
    return series.orderBy(F.col("period").asc(), F.col("series_id").asc()).limit(n)


def distinct_labels(labelled: DataFrame, label: str = "label") -> DataFrame:
    """Labels present among labelled rows."""
    return labelled.select(label).distinct()


def series_missing_months(
    labelled: DataFrame,
    start: _dt.date = defaults.ANALYSIS_START,
    end: _dt.date = defaults.ANALYSIS_END,
) -> DataFrame:
    """Per series, the months of the range in which it has no row (month's first day).

    Present months are gathered per series as a set; the set holds at most the range's
    months, so it stays small however many rows a hot series has. The months of the
    range are generated per series, never joined across series.
    """
    parts = list(defaults.SERIES_ID_PARTS)
    first, last = start.replace(day=1), end.replace(day=1)
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    # Rows reduce to distinct months before the shuffle; only those are gathered.
    distinct = labelled.select(*parts, F.trunc("period", "month").alias("month")).distinct()
    present = distinct.groupBy(*parts).agg(F.collect_set("month").alias("present"))
    return present.select(
        series_id(parts).alias("series_id"),
        *parts,
        F.explode(F.array_except(months, "present")).alias("month"),
    )


def revision_impact(labelled: DataFrame, revision_after_days: int = 120) -> DataFrame:
    """Per series row, the share of value and quantity that arrived as late revisions.

    A row is a revision when it was loaded more than ``revision_after_days`` after the
    end of its period's month (regular loads follow within weeks). Only series rows
    holding at least one revision are listed; ``revised_share`` is revised value over
    total value, 0.0 when the total is 0.
    """
    month_end = F.last_day("period")
    late = F.col("loaded_at") > F.date_add(month_end, revision_after_days)
    out = labelled.groupBy(*defaults.SERIES_KEYS).agg(
        F.sum("value").alias("total_value"),
        F.sum(F.when(late, F.col("value")).otherwise(0)).alias("revised_value"),
        F.sum("quantity").alias("total_quantity"),
        F.sum(F.when(late, F.col("quantity")).otherwise(0)).alias("revised_quantity"),
        F.count_if(late).alias("revised_rows"),
    )
    return (
        out.where(F.col("revised_rows") > 0)
        .withColumn("revised_share", ratio_or_zero("revised_value", "total_value"))
        .withColumn("series_id", series_id())
        .select(
            "series_id", *defaults.SERIES_KEYS, "total_value", "revised_value", "total_quantity",
            "revised_quantity", "revised_rows", "revised_share",
        )
    )
