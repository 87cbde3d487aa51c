"""Exact search for the largest inner products.

Vectors are processed from long to short. They are rotated once, so that their first
coordinates hold most of their length; the product over those, plus the product of the lengths
of the rests (Cauchy-Schwarz), bounds the whole product from above. Only pairs whose bound reaches
the best results so far are multiplied in full. Queries are dealt into blocks of bounded size, one searched
after the other; every block meets all vectors, wherever those lie, and sends on no more than its best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import stored
from paddock.sources.tables import new_work_dir

# Queries sent to every task at once; vectors that fit the rotation and give first results.
QUERY_BLOCK = 16_384
SEEDS = 4_096
# Coordinates of the partial product, and vectors multiplied at once.
LEADING = 24
ROWS = 512
# Found pairs a task holds before it keeps only the best of each query.
HELD_PAIRS = 500_000


def scaled_vectors(vectors: DataFrame, scale: float = 64.0, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``length`` and ``v``: floor(``scale`` * x) of each component as packed doubles.

    Rows without a key take no part, nor do vectors that are NULL, hold NULL or non-finite
    components, or have another number of components than most. Each part of the result is in
    descending order of length.
    """
    size = F.size(vector)
    usual = vectors.where(size > 0).groupBy(size.alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = usual["n"] if usual else 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float)
            v = np.floor(scale * values.reshape(-1, width))
            good = np.isfinite(v).all(axis=1)
            v = v[good]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(good)), pa.array(np.sqrt((v * v).sum(axis=1))), pa.array([x.tobytes() for x in v], pa.binary())],
                names=["vec_id", "length", "v"],
            )

    known = vectors.where(F.col(key).isNotNull() & (size == width) & (size > 0)).select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("x"))
    return known.mapInArrow(run, "vec_id long, length double, v binary").sortWithinPartitions(F.desc("length"), "vec_id")


def _unpacked(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), float).reshape(len(packed), -1)


class QueryBlock:
    """Queries of one block with the score that a vector must reach for each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.vectors, self.rotation, self.k = ids, vectors, rotation, k
        turned = vectors @ rotation
        self.lead, self.rest = turned[:, :LEADING], np.linalg.norm(turned[:, LEADING:], axis=1)
        self.length = np.linalg.norm(vectors, axis=1)
        self.least = np.full(len(ids), -np.inf)

    def search(self, blocks: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best vectors among ``blocks`` of ids and vectors: query numbers, scores and ids."""
        least = self.least.copy()
        held = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
        size = 0
        for ids, v in blocks:
            length = np.linalg.norm(v, axis=1)
            # Bounds are computed in floating point: leave room for rounding.
            slack = 1e-9 * (1 + length.max() * self.length)
            live = np.flatnonzero(length.max() * self.length + slack >= least)
            if not len(live):
                continue
            turned = v @ self.rotation
            bound = self.lead[live] @ turned[:, :LEADING].T
            bound += np.outer(self.rest[live], np.linalg.norm(turned[:, LEADING:], axis=1))
            q, c = np.nonzero(bound >= (least - slack)[live, None])
            if len(q) > 0.1 * bound.size:
                full = self.vectors[live] @ v.T
                q, c = np.nonzero(full >= least[live, None])
                score = full[q, c]
            else:
                score = np.einsum("ij,ij->i", self.vectors[live[q]], v[c])
            q = live[q]
            use = (score >= least[q]) & (self.ids[q] != ids[c])
            held.append((q[use], score[use], ids[c[use]]))
            size += int(use.sum())
            if size > HELD_PAIRS:
                held = [self._best(held, least)]
                size = len(held[0][0])
        return self._best(held, least)

    def _best(self, held: list, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best of each query, ties to the smaller id; ``least`` rises to the last of k."""
        q, score, ids = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((ids, -score, q))
        q, score, ids = q[order], score[order], ids[order]
        first = np.searchsorted(q, q)
        rank = np.arange(len(q)) - first
        last = rank == self.k - 1
        least[q[last]] = np.maximum(least[q[last]], score[last])
        use = rank < self.k
        return q[use], score[use], ids[use]


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``k`` largest inner products of each query among all vectors but those of its own id.

    ``is_query`` chooses the queries by ``vec_id``; of repeated ids one row asks. Components are
    scaled and rounded down first, see ``scaled_vectors``, so scores are whole numbers, exact up to
    2^53. Returns ``query_id``, ``rank`` (from 1, ties to the smaller id), ``vec_id`` and ``score``; a
    query has fewer rows if there are fewer vectors. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = stored(scaled_vectors(vectors, scale), "scaled-vectors")
    queries = rows.where(is_query).dropDuplicates(["vec_id"])
    seeds = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SEEDS).select("vec_id", "v").collect()
    results = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if not seeds:
        return results
    seed_ids, seed_vectors = np.array([r["vec_id"] for r in seeds]), _unpacked([r["v"] for r in seeds])
    # Directions of falling weight; any rotation gives right results.
    _, _, turned = np.linalg.svd(seed_vectors, full_matrices=True)
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    asked_folder, found_folder = new_work_dir(spark, "query-blocks"), new_work_dir(spark, "top-products")
    queries = queries.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
    queries.repartition("block").write.partitionBy("block").parquet(asked_folder)
    results.write.parquet(found_folder)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # One block at a time is in memory, on the driver as in the tasks; its results go to files.
    for number in range(blocks):
        asked = spark.read.schema("vec_id long, v binary, block long").parquet(asked_folder).where(F.col("block") == number).collect()
        if not asked:
            continue
        block = QueryBlock(np.array([r["vec_id"] for r in asked]), _unpacked([r["v"] for r in asked]), turned.T, k)
        block.least = _first_scores(block, seed_ids, seed_vectors)
        shared = spark.sparkContext.broadcast(block)
        ranked = _search_all(rows, shared).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked.select(*results.columns).write.mode("append").parquet(found_folder)
        shared.destroy()
    return spark.read.schema(results.schema).parquet(found_folder)


def _first_scores(block: QueryBlock, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Score of the k-th best seed of each query: no vector below it can be in the result."""
    least = np.full(len(block.ids), -np.inf)
    for at in range(0, len(block.ids), ROWS) if len(ids) > block.k else ():
        part = slice(at, at + ROWS)
        score = block.vectors[part] @ vectors.T
        score[block.ids[part, None] == ids[None, :]] = -np.inf
        least[part] = -np.partition(-score, block.k - 1, axis=1)[:, block.k - 1]
    return least


def _search_all(rows: DataFrame, shared) -> DataFrame:
    """Best vectors of each part of ``rows`` for the queries of a broadcast block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS):
                    part = batch.slice(at, ROWS)
                    yield part.column(0).to_numpy(), _unpacked(part.column(1).to_pylist())

        q, score, ids = shared.value.search(parts())
        yield pa.RecordBatch.from_arrays(
            [pa.array(shared.value.ids[q]), pa.array(ids), pa.array(score.astype(np.int64))], names=["query_id", "vec_id", "score"]
        )

    return rows.select("vec_id", "v").mapInArrow(run, "query_id long, vec_id long, score long")
