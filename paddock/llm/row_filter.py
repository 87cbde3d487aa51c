"""Finds the few rows of a large table that a set of keys may name, without moving the others.

The keys set bits of a filter (a Bloom filter) that Spark sends to the tasks inside the plan. Rows
whose bits are not all set have none of the keys and stay where they are; only the rest, a few of
them by chance, need to meet the keys in a join. The filter has a fixed largest size. With far more
keys than bits, more rows take part in the join, and the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 12
# Words of 64 bits in the largest filter: 8 MB.
MAX_WORDS = 1 << 20
HASHES = 4


def may_be_in(keys: DataFrame, count: int) -> tuple[DataFrame, int]:
    """One row with ``words``, the filter of the column ``key`` (long) of ``keys``, and the number of words."""
    size = min(MAX_WORDS, 1 << max(4, (count * BITS_PER_KEY // 64).bit_length()))
    places = keys.select(F.explode(F.array(*[_place(F.col("key"), i, size * 64) for i in range(HASHES)])).alias("place"))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    words = places.groupBy(F.floor(F.col("place") / 64).alias("at")).agg(F.bit_or(bit).alias("word"))
    none = keys.sparkSession.range(size).select(F.col("id").alias("at"), F.lit(0).cast("long").alias("word"))
    words = words.unionByName(none).groupBy("at").agg(F.bit_or("word").alias("word"))
    return words.agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]).alias("words")), size


def _place(key: Column, number: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(number)), F.lit(bits))


def split_rows(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be in the column ``key`` of ``keys``, and all others.

    ``keys`` should be a stored table. Every key of ``rows`` that is in ``keys`` is in the first part.
    """
    words, size = may_be_in(keys, keys.count())
    found = F.lit(True)
    for i in range(HASHES):
        place = _place(key, i, size * 64)
        word = F.get(words.scalar(), F.floor(place / 64).cast("int"))
        found = found & (F.getbit(word, F.pmod(place, F.lit(64)).cast("int")) == 1)
    return rows.where(found), rows.where(~found)
