"""Joins against a side that may or may not be small.

Broadcasting skips the shuffle of the large side, which matters when one key (a hot
state, a hot file) holds a large share of the rows: a shuffle join would send all of
that key to one task. A side is broadcast only after a bounded probe proves it small;
otherwise the join falls back to Spark's shuffle join, where adaptive execution splits
skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock import defaults

# Sides up to this many rows are measured by reading their row sizes once.
SMALL_SIDE_ROWS = 10_000


def fits_broadcast(
    df: DataFrame,
    max_rows: int = defaults.BROADCAST_MAX_ROWS,
    max_bytes: int | None = defaults.BROADCAST_MAX_BYTES,
) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and about ``max_bytes`` of data.

    The probe reads at most ``max_rows + 1`` rows, so it stays cheap when the side turns
    out to be large. Bytes are measured as the JSON text of each row, an upper estimate
    of the in-memory size of the broadcast relation.
    """
    size = F.octet_length(F.to_json(F.struct(*df.columns)))
    # Most sides are tiny: one bounded read of row sizes settles them.
    head = df.select(size.alias("b")).limit(min(max_rows, SMALL_SIDE_ROWS) + 1).collect()
    if len(head) <= min(max_rows, SMALL_SIDE_ROWS):
        return max_bytes is None or sum(r["b"] or 0 for r in head) <= max_bytes
    if max_rows <= SMALL_SIDE_ROWS:
        return False
    aggs = [F.count(F.lit(1)).alias("n")]
    if max_bytes is not None:
        aggs.append(F.sum("b").alias("b"))
    # Only row sizes meet in the one task that a limit ends in.
    row = df.select(size.alias("b")).limit(max_rows + 1).agg(*aggs).first()
    if row["n"] > max_rows:
        return False
    return max_bytes is None or (row["b"] or 0) <= max_bytes


def join_small(
    large: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_rows: int = defaults.BROADCAST_MAX_ROWS,
    max_bytes: int | None = defaults.BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Join ``large`` to ``small``, broadcasting ``small`` when it is proven small."""
    if fits_broadcast(small, max_rows, max_bytes):
        small = F.broadcast(small)
    return large.join(small, on, how)
