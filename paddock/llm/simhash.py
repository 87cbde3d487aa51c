"""Near copies by 64-bit fingerprints (SimHash) that differ in few bits, found with BK-trees.

Fingerprints that differ in at most three bits agree in two of five blocks of bits. Each distinct
fingerprint is therefore sent to ten buckets, one for every two of its blocks. A bucket's members
form a BK-tree: a child hangs under its parent by their number of differing bits, so a search for
close fingerprints follows only edges within the radius of its own distance to the parent. A task
holds the trees of many buckets. The tree of a very large bucket is cut into parts of bounded
size, and each part is sent to all queries of that bucket, which are cut up in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.storage import stored

WORDS = 3
SEED = 42
RADIUS = 3
# Widths of the blocks of bits. Fingerprints within the radius share all but RADIUS of them.
BLOCKS = (13, 13, 13, 13, 12)
# Members of a bucket in one tree, and rows that a task gets at a time.
TREE = 20_000
TASK_ROWS = 200_000
# Pairs of query and tree node that a search holds at a time.
FRONTIER = 2_000_000
# Shingles whose bits are added up at a time.
BIT_ROWS = 50_000


def fingerprint(text: str | None) -> int:
    """SimHash of ``text`` as a signed 64-bit integer: a bit is set if it is in over half the shingles' hashes."""
    # The methods of bytes change A to Z alone and split at ASCII white space alone.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - WORDS + 1)
    last = ends[min(WORDS, len(words)) - 1 :]
    hashes = np.array([xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist())], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BIT_ROWS):
        part = hashes[at : at + BIT_ROWS]
        ones += np.unpackbits(part.view(np.uint8)).reshape(len(part), 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, f"doc_id {kind}, fingerprint long")


def bucket_keys(value: Column) -> Column:
    """Keys of the buckets of a fingerprint: every choice of as many blocks as close ones must share."""
    blocks, at = [], 0
    for width in BLOCKS:
        blocks.append((width, F.shiftrightunsigned(value, at).bitwiseAND(F.lit((1 << width) - 1))))
        at += width
    keys = []
    for number, chosen in enumerate(combinations(blocks, len(BLOCKS) - RADIUS)):
        found = F.lit(number).cast("long")
        for width, block in chosen:
            found = F.shiftleft(found, width).bitwiseOR(block)
        keys.append(found)
    return F.array(*keys)


class Forest:
    """BK-trees of many buckets, grown together level by level.

    ``tree`` numbers the tree of each of the distinct ``values``, in ascending order.
    """

    def __init__(self, tree: np.ndarray, values: np.ndarray):
        self.values = values
        self.tree, self.root = np.unique(tree, return_index=True)
        parent, edge = np.full(len(values), -1), np.zeros(len(values), np.int64)
        rest, group = np.arange(len(values)), tree
        while len(rest):
            # The first value of each group becomes a node; the others hang below it by their distance.
            head = np.r_[True, group[1:] != group[:-1]]
            above = rest[head][np.cumsum(head) - 1][~head]
            rest = rest[~head]
            parent[rest], edge[rest] = above, np.bitwise_count(values[rest] ^ values[above])
            group = above * 65 + edge[rest]
            order = np.argsort(group, kind="stable")
            rest, group = rest[order], group[order]
        below = np.flatnonzero(parent >= 0)
        links = parent[below] * 65 + edge[below]
        order = np.argsort(links)
        self.links, self.child = links[order], below[order]

    def search(self, tree: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of queries and of values in their tree that differ in at most RADIUS bits."""
        at = np.minimum(np.searchsorted(self.tree, tree), len(self.tree) - 1)
        known = np.flatnonzero(self.tree[at] == tree)
        waiting = [(known, self.root[at[known]])]
        while waiting:
            query, node = waiting.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                waiting += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(queries[query] ^ self.values[node]).astype(np.int64)
            close = distance <= RADIUS
            if close.any():
                yield query[close], node[close]
            first = np.searchsorted(self.links, node * 65 + np.maximum(distance - RADIUS, 0))
            count = np.searchsorted(self.links, node * 65 + np.minimum(distance + RADIUS, 64), "right") - first
            if count.any():
                ends = np.cumsum(count)
                child = np.arange(ends[-1]) + np.repeat(first - ends + count, count)
                waiting.append((np.repeat(query, count), self.child[child]))


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked numbers ``a`` and ``b`` the same smallest ``label``, in place; a label is a number that has itself."""
    while True:
        a, b = label[a], label[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label[:] = label[label]


def close_links(distinct: DataFrame) -> DataFrame:
    """Links ``a`` and ``b`` that join all values of the column ``fingerprint`` within RADIUS of each other.

    A task returns no more links than it has values, however many pairs are close.
    """
    members = distinct.select("fingerprint", F.explode(bucket_keys(F.col("fingerprint"))).alias("bucket"))
    sizes = stored(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "fingerprint-buckets")
    members = members.join(sizes.select("bucket", F.ceil(F.col("n") / TREE).alias("parts")), "bucket")
    # In a bucket of several parts, the tree of each meets the queries of its own and all later ones.
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    members = members.select("bucket", "fingerprint", part.alias("part"), other).select(
        F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("tree"),
        "fingerprint",
        (F.col("part") <= F.col("other")).alias("grows"),
        (F.col("part") >= F.col("other")).alias("asks"),
    )
    rows = sizes.agg(F.sum(F.col("n") * F.ceil(F.col("n") / TREE))).first()[0] or 0

    def link(table: pa.Table) -> pa.Table:
        tree, own = table["tree"].to_numpy(), table["fingerprint"].to_numpy()
        grows, asks = table["grows"].to_numpy(), table["asks"].to_numpy()
        values, number = np.unique(own, return_inverse=True)
        label = np.arange(len(values))
        order = np.flatnonzero(grows)[np.argsort(tree[grows], kind="stable")]
        forest, asking = Forest(tree[order], own[order].view(np.uint64)), np.flatnonzero(asks)
        for query, node in forest.search(tree[asking], own[asking].view(np.uint64)):
            join_labels(label, number[asking[query]], number[order[node]])
        moved = np.flatnonzero(label != np.arange(len(values)))
        return pa.table({"a": values[label[moved]], "b": values[moved]})

    tasks = F.pmod(F.col("tree"), F.lit(rows // TASK_ROWS + 1)).alias("task")
    return members.groupBy(tasks).applyInArrow(link, "a long, b long")


def fingerprint_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and group of every row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest key that links of at most three differing bits lead to.

    Texts without a word (NULL, empty, white space) have fingerprint zero and are linked like any
    other. Repeated rows are in one group; a NULL key never names a group unless all its keys are
    NULL. An empty table gives an empty result.
    """
    rows = stored(fingerprints(docs, key, text), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = connected_components(stored(close_links(distinct), "close-fingerprints"))
    linked = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
    linked = stored(linked.select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")), "fingerprint-roots")
    groups = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = stored(linked.select("fingerprint", "root").join(groups, "root").drop("root"), "fingerprint-groups")
    found = rows.join(groups, "fingerprint")
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
