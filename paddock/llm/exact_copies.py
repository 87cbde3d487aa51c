"""Removal of texts that are equal up to the case of the letters A to Z.

Two passes over narrow digests: the first counts every digest in a filter of two-bit counters
(a Bloom filter that also knows "more than once"), the second looks each digest up. A digest
whose counters are not all above one has no copy and passes straight through; only the others
shuffle to be compared exactly. The filter has a fixed largest size. Beyond that size it lets
more unique digests through to the shuffle, and the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.row_filter import split_rows
from paddock.llm.storage import stored, temporary_tables

# Counters for each digest, and the most counters of a filter (one byte each while it is built).
COUNTERS_PER_ROW = 16
MAX_COUNTERS = 1 << 26
# Counters sent as one row when the filters of tasks are added up.
SEGMENT = 1 << 16
HASHES = 4


def text_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``sha`` (SHA-256 of the UTF-8 text, A to Z in lower case; NULL is empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # bytes.lower() changes A to Z alone, as asked.
            shas = [hashlib.sha256((t or b"").lower()).digest() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shas, pa.binary())], names=["doc_id", "sha"])

    kind = docs.schema[key].dataType.simpleString()
    narrow = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("binary").alias("t"))
    return narrow.mapInArrow(run, f"doc_id {kind}, sha binary")


def _places(shas: pa.Array, size: int) -> np.ndarray:
    """Counters of each digest: a row of HASHES positions below ``size``, a power of two."""
    words = np.frombuffer(b"".join(shas.to_pylist()), "<u8").reshape(-1, 4)
    return (words[:, :HASHES] & np.uint64(size - 1)).astype(np.int64)


def repeated_filter(digests: DataFrame, rows: int) -> tuple[np.ndarray, int]:
    """Bits of the counters that more than one digest of ``digests`` has raised, and their number.

    Tasks count alone, then their counters are added up segment by segment; what reaches the
    driver is one bit a counter, 8 MB at most.
    """
    size = 1 << max(16, min(MAX_COUNTERS, rows * COUNTERS_PER_ROW).bit_length())
    size = min(size, MAX_COUNTERS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, np.uint8)
        for batch in batches:
            for column in _places(batch.column(0), size).T:
                # In a place raised twice within a batch, the second step counts too.
                distinct, times = np.unique(column, return_counts=True)
                counters[distinct] = np.minimum(counters[distinct] + np.minimum(times, 2), 2)
        for at in range(0, size, SEGMENT):
            part = counters[at : at + SEGMENT]
            if part.any():
                yield pa.RecordBatch.from_pydict({"segment": [at // SEGMENT], "once": [_bits(part >= 1)], "twice": [_bits(part >= 2)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                a, b = np.frombuffer(row["once"], np.uint8), np.frombuffer(row["twice"], np.uint8)
                k = row["segment"]
                seen = once.get(k, np.zeros_like(a))
                twice[k] = twice.get(k, np.zeros_like(b)) | b | (seen & a)
                once[k] = seen | a
        for k, bits in twice.items():
            yield pa.RecordBatch.from_pydict({"segment": [k], "twice": [bits.tobytes()]})

    parts = digests.select("sha").mapInArrow(count, "segment long, once binary, twice binary")
    merged = parts.repartition(F.col("segment")).mapInArrow(add, "segment long, twice binary")
    bits = np.zeros(size // 8, np.uint8)
    for row in merged.collect():
        at = row["segment"] * SEGMENT // 8
        bits[at : at + SEGMENT // 8] = np.frombuffer(row["twice"], np.uint8)
    return bits, size


def _bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags, bitorder="little").tobytes()


def mark_repeated(digests: DataFrame) -> DataFrame:
    """Add ``maybe``: false where no other row can have the same ``sha``."""
    bits, size = repeated_filter(digests, digests.count())
    shared = digests.sparkSession.sparkContext.broadcast(bits)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _places(batch.column("sha"), size)
            found = ((shared.value[at >> 3] >> (at & 7)) & 1).astype(bool).all(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=[*batch.schema.names, "maybe"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in digests.schema)
    return digests.mapInArrow(look, f"{fields}, maybe boolean")


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id`` (largest key among equal texts),
    ``group_size``, ``kept`` and ``text_sha256`` (hexadecimal).

    A NULL text equals an empty one; a NULL key is smaller than any other. Where rows of a group
    share the largest key, one of them is kept. An empty table gives an empty result.
    """
    marked = mark_repeated(stored(text_digests(docs, key, text), "digests"))
    # Rows get a number, so that of those with a group's largest key one is kept.
    marked = stored(marked.withColumn("row", F.monotonically_increasing_id()), "marked-digests")
    alone = marked.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha"
    )
    rows = marked.where("maybe")
    groups = rows.groupBy("sha").agg(F.max(F.struct("doc_id", "row")).alias("top"), F.count(F.lit(1)).alias("group_size"))
    # From its files, the join can split the rows of a very large group over many tasks.
    groups = stored(groups, "copy-groups")
    several = rows.join(groups, "sha").select(
        "doc_id", F.col("top.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("top.row")).alias("kept"), "sha"
    )
    return alone.unionByName(several).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("sha")).alias("text_sha256")
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``docs`` without those whose text has an equal one with a larger ``key``.

    Every column stays as it is. Rows with equal text and equal key leave one row; NULL texts equal
    empty ones. Rows without a copy pass straight through, whatever their number: only those that
    a filter of the copies' keys lets through shuffle, and a group's rows reduce to one in each
    task before they do.
    """
    with temporary_tables(docs.sparkSession):
        copied = copy_groups(docs, key, text).where("group_size > 1").select(F.xxhash64("doc_id").alias("key"))
        copied = stored(copied, "copied-documents", lasting=True)
    several, alone = split_rows(docs, F.xxhash64(key), copied)
    ascii_lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = several.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.sha2(ascii_lower, 256).alias("sha"))
    kept = rows.groupBy("sha").agg(F.max_by("row", F.struct(f"row.{key}")).alias("row"))
    return alone.unionByName(kept.select("row.*"))
