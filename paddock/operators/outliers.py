"""Rows whose unit price is far out of line with others of the same commodity label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.tables import stored

# Width of the ranges in which values are counted before a median is looked up.
STEP = 1e-4
# Makes the median absolute deviation comparable to a standard deviation.
NORMAL = 0.6745
FAR = 3.5


def exact_medians(counts: DataFrame, keys: list[str], value: str, n: str = "n") -> DataFrame:
    """Exact median of ``value`` for each group of ``keys``, as ``median``.

    ``counts`` has one row for each distinct value of a group and says how often it occurs (``n``). Rows
    are first counted in narrow ranges of the value; only distinct values in the range that holds the middle are
    sorted, so no task gets a whole group. With an even number of rows the middle two are averaged.
    """
    ranged = counts.withColumn("range", F.floor(F.col(value) / STEP))
    group = Window.partitionBy(*keys)
    ranges = ranged.groupBy(*keys, "range").agg(F.sum(n).alias("rows"))
    ranges = ranges.withColumns({"upto": F.sum("rows").over(group.orderBy("range")), "total": F.sum("rows").over(group)})
    # Places of the middle two rows; the same place twice if their number is odd.
    low, high = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    before = F.col("upto") - F.col("rows")
    middle = ranges.where((F.col("upto") >= low) & (before < high)).select(*keys, "range", before.alias("before"), low.alias("low"), high.alias("high"))
    near = ranged.join(middle, [*keys, "range"])
    last = F.col("before") + F.sum(n).over(Window.partitionBy(*keys, "range").orderBy(value))
    near = near.withColumn("last", last).withColumn("first", F.col("last") - F.col(n) + 1)

    def at(place: str) -> Column:
        return F.max(F.when(F.col(place).between(F.col("first"), F.col("last")), F.col(value)))

    return near.groupBy(*keys).agg(((at("low") + at("high")) / 2).alias("median"))


def price_outliers(labelled: DataFrame, far: float = FAR) -> DataFrame:
    """Rows of ``labelled`` whose unit price is out of line with its animal type, flow and label, with their ``score``.

    The score is the distance of the price's logarithm from the group's median, in robust standard
    deviations (median absolute deviations over 0.6745); rows beyond ``far`` on either side are listed. Rows without a
    value or quantity have no price. A group in which over half of the rows share a price has no scale and gives no rows.
    """
    keys = ["animal_type", "flow_type", "label"]
    price = F.log(F.col("value") / F.col("quantity"))
    priced = labelled.where("value > 0 and quantity > 0").withColumn("log_price", price)
    # Spark knows the size of written tables, and broadcasts the medians as long as they are small.
    counts = stored(priced.groupBy(*keys, "log_price").agg(F.count(F.lit(1)).alias("n")), "price-counts")
    medians = stored(exact_medians(counts, keys, "log_price"), "price-medians")
    off = counts.join(medians, keys).withColumn("off", F.abs(F.col("log_price") - F.col("median")))
    spreads = exact_medians(off, keys, "off").where("median > 0").withColumnRenamed("median", "spread")
    scored = priced.join(stored(medians.join(spreads, keys), "price-spreads"), keys)
    score = NORMAL * (F.col("log_price") - F.col("median")) / F.col("spread")
    return scored.withColumn("score", score).where(F.abs("score") > far).select(*labelled.columns, "score")
