"""Trading series side by side in time: gapless panels, yearly balances and forecasts.

Rows are summed to one cell for each series and month first. A series then has as many cells as the
range has months, however many rows it has, so gathering them is safe for any hot series.
"""

from __future__ import annotations

import datetime as _dt
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock import defaults
from paddock.operators.series import months_in_range
from paddock.sources.tables import stored

PARTS = list(defaults.SERIES_ID_PARTS)
CELL = ("total_value", "total_quantity", "num_transactions")
YEAR = 12
# Weights of a forecast's parts are tried in steps of one over this number.
WEIGHT_STEPS = 20


def monthly_cells(
    labelled: DataFrame, start: _dt.date = defaults.ANALYSIS_START, end: _dt.date = defaults.ANALYSIS_END
) -> DataFrame:
    """One row per series with ``cells``: value, quantity and row count of every month of the range.

    Months without a row are zero; mid-month dates belong to their month and rows outside the
    range to none.
    """
    sums = labelled.groupBy(*PARTS, F.trunc("period", "month").alias("month")).agg(
        F.sum("value").alias("total_value"), F.sum("quantity").alias("total_quantity"), F.count(F.lit(1)).alias("num_transactions")
    )
    entries = F.collect_list(F.struct("month", F.struct(*CELL)))
    series = sums.groupBy(*PARTS).agg(F.map_from_entries(entries).alias("found"))
    months = F.sequence(F.lit(start.replace(day=1)), F.lit(end.replace(day=1)), F.expr("INTERVAL 1 MONTH"))

    def cell(month: Column) -> Column:
        sums = F.element_at("found", month)
        return F.struct(month.alias("month"), *[F.coalesce(sums[c], F.lit(0)).alias(c) for c in CELL])

    return series.select(*PARTS, F.transform(months, cell).alias("cells"))


def series_panel(
    labelled: DataFrame, start: _dt.date = defaults.ANALYSIS_START, end: _dt.date = defaults.ANALYSIS_END
) -> DataFrame:
    """Every series with every month of the range, its yearly sum and its change from a year before.

    ``value_12m`` adds up the month and the eleven before it, ``value_change`` compares with the same
    month a year earlier; both are NULL where the range starts too late for them.
    """
    by_month = Window.partitionBy(*PARTS).orderBy("month")
    year = by_month.rowsBetween(1 - YEAR, 0)
    full = F.count(F.lit(1)).over(year) == YEAR
    return monthly_cells(labelled, start, end).select(*PARTS, F.inline("cells")).withColumns(
        {
            "value_12m": F.when(full, F.sum("total_value").over(year)),
            "value_change": F.col("total_value") - F.lag("total_value", YEAR).over(by_month),
        }
    )


def year_balance(labelled: DataFrame, start: _dt.date = defaults.ANALYSIS_START) -> DataFrame:
    """Exports, imports and balance per state, animal type and trade year.

    Trade years begin in the month of ``start`` and are named by the year they end in.
    ``balance_change`` compares with the year before, which counts as zero where it has no row, and
    is NULL in the first year. ``export_share`` is the state's part of all exports of its animal
    type and year, NULL where there are none.
    """
    shift = (13 - start.month) % 12
    first = start.year + (shift > 0)
    value = {flow: F.coalesce(F.sum(F.when(F.col("flow_type") == flow, F.col("value"))), F.lit(0)) for flow in ("Export", "Import")}
    sums = labelled.groupBy("state", "animal_type", F.year(F.add_months("period", shift)).alias("trade_year")).agg(
        value["Export"].alias("export_value"), value["Import"].alias("import_value")
    )
    sums = sums.withColumn("balance", F.col("export_value") - F.col("import_value"))
    # A frame of values holds the year before alone, or nothing if it has no row.
    before = Window.partitionBy("state", "animal_type").orderBy("trade_year").rangeBetween(-1, -1)
    change = F.col("balance") - F.coalesce(F.sum("balance").over(before), F.lit(0))
    # One row for each state is left, so the states of a year are few.
    exports = F.sum("export_value").over(Window.partitionBy("animal_type", "trade_year"))
    return sums.withColumns(
        {
            "balance_change": F.when(F.col("trade_year") > first, change),
            "export_share": F.when(exports != 0, F.col("export_value") / exports),
        }
    )


def _year_ahead(cut: int) -> Column:
    """For each of the twelve months after the first ``cut`` cells: the month, its value and the parts of
    its forecast, which see only earlier cells."""

    def value(at: int) -> Column:
        return F.get("cells", F.lit(at))["total_value"].cast("double")

    def mean(places: range) -> Column:
        return sum((value(at) for at in places), F.lit(0.0)) / len(places)

    level = mean(range(cut - YEAR, cut))
    ahead = [
        F.struct(
            F.get("cells", F.lit(at))["month"].alias("month"),
            F.get("cells", F.lit(at))["total_value"].alias("actual_value"),
            value(at - YEAR).alias("p0"),
            mean(range(at % YEAR, cut, YEAR)).alias("p1"),
            level.alias("p2"),
        )
        for at in range(cut, cut + YEAR)
    ]
    return F.inline(F.array(*ahead))


def blend_weights(backtest: DataFrame) -> tuple[float, ...]:
    """Weights of the parts ``p0``, ``p1`` and ``p2``, adding up to one, with the least squared error.

    One aggregation sums the products of all parts; every choice of weights is then judged by those
    sums alone.
    """
    names = ["p0", "p1", "p2"]
    off = [F.col(n) - F.col("actual_value") for n in names]
    sums = backtest.agg(*[F.sum(a * b) for a in off for b in off]).first()
    tried = [tuple(w / WEIGHT_STEPS for w in (a, b, WEIGHT_STEPS - a - b)) for a, b in product(range(WEIGHT_STEPS + 1), repeat=2) if a + b <= WEIGHT_STEPS]
    return min(tried, key=lambda w: sum(x * y * (sums[3 * i + j] or 0.0) for i, x in enumerate(w) for j, y in enumerate(w)))


def series_forecast(
    labelled: DataFrame, start: _dt.date = defaults.ANALYSIS_START, end: _dt.date = defaults.ANALYSIS_END
) -> DataFrame:
    """Monthly value of each series in the range's last year, forecast from the years before it.

    A forecast blends last year's value of the month, the month's mean over all years and the mean
    of the last twelve months. The blend is the one that would have forecast the last known year
    best. Only series with a row before the forecast year are listed, and no row of that year has
    a part in any forecast.
    """
    months = months_in_range(start, end)
    cut = months - YEAR
    if months < 4 * YEAR:
        raise ValueError("a forecast needs a range of at least four years")
    series = stored(monthly_cells(labelled, start, end), "series-cells")
    series = series.where(F.exists(F.slice("cells", 1, cut), lambda c: c["num_transactions"] > 0))
    weights = blend_weights(series.select(_year_ahead(cut - YEAR)))
    blend = sum((F.col(f"p{i}") * w for i, w in enumerate(weights)), F.lit(0.0))
    return series.select(*PARTS, _year_ahead(cut)).select(*PARTS, "month", "actual_value", blend.alias("forecast_value"))


def series_history(labelled: DataFrame) -> DataFrame:
    """Every state that each series month has been in, as rows were loaded.

    A state holds from ``valid_from``, the load time of its last rows, until ``valid_to``, when further rows
    came; the current state has none. Rows with ``valid_from`` at or before a time and a later or no
    ``valid_to`` are the series as known then.
    """
    keys = [*PARTS, "month"]
    loads = labelled.groupBy(*PARTS, F.trunc("period", "month").alias("month"), F.col("loaded_at").alias("valid_from")).agg(
        F.sum("value").alias("total_value"), F.sum("quantity").alias("total_quantity"), F.count(F.lit(1)).alias("num_transactions")
    )
    in_time = Window.partitionBy(*keys).orderBy("valid_from")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    return loads.select(
        *keys, "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), *[F.sum(c).over(so_far).alias(c) for c in CELL]
    )


def price_index(labelled: DataFrame, start: _dt.date = defaults.ANALYSIS_START) -> DataFrame:
    """Fisher price index of each animal type, flow and month against the range's first year (100).

    A label's price is its value over its quantity; rows without either take no part. Only labels
    that are priced in the month and in the first year are compared, so shifts between labels
    leave the index alone; it is NULL where there are none.
    """
    group = ["animal_type", "flow_type"]
    priced = labelled.where("value > 0 and quantity > 0")
    cells = priced.groupBy(*group, "label", F.trunc("period", "month").alias("month"))
    cells = cells.agg(*[F.sum(c).cast("double").alias(c) for c in ("value", "quantity")])
    base = F.col("month") < F.add_months(F.lit(start.replace(day=1)), YEAR)
    # A label has one cell a month.
    label = Window.partitionBy(*group, "label")
    cells = cells.withColumns({f"base_{c}": F.sum(F.when(base, F.col(c))).over(label) for c in ("value", "quantity")})
    known = F.col("base_quantity").isNotNull()
    price, base_price = F.col("value") / F.col("quantity"), F.col("base_value") / F.col("base_quantity")
    old_basket = F.sum(F.when(known, price * F.col("base_quantity"))) / F.sum("base_value")
    new_basket = F.sum(F.when(known, F.col("value"))) / F.sum(base_price * F.col("quantity"))
    return cells.groupBy(*group, "month").agg(
        F.count("base_quantity").alias("labels"), (100 * F.sqrt(old_basket * new_basket)).alias("price_index")
    )
