"""Cleaning steps of the trade job: date range, required fields, defaults, signs.

Each step is a narrow transformation (a filter or a projection), so the whole chain runs
inside one stage and Catalyst pushes the filters into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import defaults
from paddock.functions.columns import in_date_range


def date_range_filter(
    df: DataFrame,
    start: _dt.date = defaults.ANALYSIS_START,
    end: _dt.date = defaults.ANALYSIS_END,
    period: str = "period",
) -> DataFrame:
    """Rows whose ``period`` lies in ``[start, end]``; NULL periods are dropped."""
    return df.where(in_date_range(period, start, end))


def date_range_rejects(
    df: DataFrame,
    start: _dt.date = defaults.ANALYSIS_START,
    end: _dt.date = defaults.ANALYSIS_END,
    period: str = "period",
) -> DataFrame:
    """Rows dated before ``start`` or after ``end``; NULL periods are in neither list."""
    return df.where(F.col(period).isNotNull() & ~in_date_range(period, start, end))


def require_fields(
    df: DataFrame, columns: Sequence[str] = defaults.REQUIRED_TRADE_FIELDS
) -> DataFrame:
    """Rows where every column in ``columns`` is non-NULL; empty strings count as present."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def fill_defaults(df: DataFrame, values: Mapping[str, object] | None = None) -> DataFrame:
    """Replace NULLs of the given columns with defaults (by default, quantity with 0)."""
    values = {"quantity": 0} if values is None else values
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in values.items()}
    )


def non_negative_filter(df: DataFrame, columns: Sequence[str] = ("value", "quantity")) -> DataFrame:
    """Rows whose columns are all non-NULL and at least zero; run after ``fill_defaults``."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(c) >= 0)
    return df.where(cond)


def clean_trade_rows(
    df: DataFrame,
    start: _dt.date = defaults.ANALYSIS_START,
    end: _dt.date = defaults.ANALYSIS_END,
) -> DataFrame:
    """The cleaning chain: date range, required fields, quantity default, signs."""
    return (
        df.transform(date_range_filter, start, end)
        .transform(require_fields)
        .transform(fill_defaults)
        .transform(non_negative_filter)
    )
