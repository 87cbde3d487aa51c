"""Trade jobs that compare series over time: the monthly panel, yearly balances and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import outliers, panel
from paddock.plans.trade import labelled_rows


def series_panel(spark: SparkSession, tables: str) -> DataFrame:
    """Every trading series with every month of the analysis range, ready for time-series models."""
    return panel.series_panel(labelled_rows(spark, tables))


def trade_year_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Exports, imports and trade balance of each state and animal type in each trade year."""
    return panel.year_balance(labelled_rows(spark, tables))


def series_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecasts of the analysis range's last year beside what happened."""
    return panel.series_forecast(labelled_rows(spark, tables))


def series_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every state that each trading series month has been in, to read past releases back."""
    return panel.series_history(labelled_rows(spark, tables))


def trade_price_index(spark: SparkSession, tables: str) -> DataFrame:
    """How livestock prices moved each month, free of shifts between commodity labels."""
    return panel.price_index(labelled_rows(spark, tables))


def trade_price_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Trade rows whose unit price is out of line with their label, such as values in a wrong unit."""
    return outliers.price_outliers(labelled_rows(spark, tables))
