"""Bounded training samples and the hash that holds rows out of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """Fold of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, spread evenly by a hash of their id.

    Rows without a label or text take no part; of repeated ids one label counts. The labels are
    cut to the sample first, so the documents meet a table of bounded size.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.select(F.col("doc_id"), F.col(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "label").limit(rows).dropDuplicates(["doc_id"])
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")


def sample_of_each(docs: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of about ``rows`` documents of each value of column ``label``, or all if it has fewer.

    Rows without a label or text take no part. A hash of the id picks the documents, so a rare
    label is learnt as well as a common one. ``label`` must have few values: their counts are broadcast.
    """
    known = docs.where(F.col(label).isNotNull()).select("doc_id", "text", F.col(label).alias("label"))
    sizes = known.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.where(F.col("text").isNotNull()).join(F.broadcast(sizes), "label").where(place * F.col("size") < rows)
    return chosen.select("text", "label")
