"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node of the component of each node that ``links`` (columns ``a`` and ``b``) names.

    Each round hangs every node under its smallest neighbour, follows those pointers to their
    roots by doubling and replaces the links by links between roots, until none is left; the
    number of rounds grows with the logarithm of a component's size. Returns ``node`` and ``root``.
    Nodes can be of any type that has an order. An empty table gives an empty result.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    roots = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        under = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        parents = stored(under.select("node", F.least("node", "least").alias("root")), "parents")
        moved = True
        while moved:
            upper = parents.select(F.col("node").alias("root"), F.col("root").alias("above"))
            jumped = parents.join(upper, "root").select("node", F.col("above").alias("root"), (F.col("above") != F.col("root")).alias("moved"))
            jumped = stored(jumped, "parents")
            moved = not jumped.where("moved").isEmpty()
            parents = jumped.drop("moved")
        if roots is None:
            roots = parents
        else:
            upper = parents.select(F.col("node").alias("root"), F.col("root").alias("above"))
            roots = stored(roots.join(upper, "root", "left").select("node", F.coalesce("above", "root").alias("root")), "roots")
        a = parents.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        b = parents.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        ends = links.join(a, "a").join(b, "b").where("ra <> rb")
        links = stored(ends.select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct(), "links")
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
