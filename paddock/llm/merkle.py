"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Every row is a leaf. The leaves of a source are hashed together in runs of 16 until one node
remains, and so are the sources. A superblock holds 16^3 consecutive nodes. Going up, tasks reduce
superblocks to their roots, which are the nodes of the next table, 4,096 times shorter. Going down,
the nodes of each superblock are cogrouped with the outer nodes on its way to the root, so that one
task finishes its reduction, joins its proofs and folds them. No task gets more than a superblock.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import stored
from paddock.operators.joins import join_small

FAN_OUT = 16
# Levels that a superblock is reduced by, and the nodes it holds.
LEVELS = 3
SUPERBLOCK = FAN_OUT**LEVELS
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(parts: list[str]) -> str:
    """Hexadecimal SHA-256 of the joined parts."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(values: list[Column]) -> Column:
    """Digest of a row: every value with its length before it, ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``position`` (from 0, by ``order`` within ``tree``) and ``size`` (rows of the tree).

    Rows are sorted by range over all tasks, so a tree of any size is spread; only one row for each
    tree and task is added up to find where the rows of a task begin.
    """
    placed = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(placed.withColumn("spot", F.monotonically_increasing_id()), name)
    placed = placed.withColumn("part", F.shiftright("spot", 33))
    runs = placed.groupBy("tree", "part").agg(F.min("spot").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(tree).alias("size"))
    found = join_small(placed, stored(runs, f"{name}-runs"), ["tree", "part"])
    return found.withColumn("position", F.col("spot") - F.col("first") + F.col("before")).drop("spot", "part", "first", "before")


def levels_of(nodes: list[str], size: int) -> list[list[str]]:
    """The nodes of a superblock and of each level above them, up to its root.

    ``size`` counts the nodes of the whole tree: reduction ends where the tree has one node left.
    """
    levels = [nodes]
    while size > 1 and len(levels) <= LEVELS:
        nodes = [digest(nodes[at : at + FAN_OUT]) for at in range(0, len(nodes), FAN_OUT)]
        size = -(-size // FAN_OUT)
        levels.append(nodes)
    return levels


def siblings(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    """Joined digests left and right of node ``at`` in its run, for every level below the root."""
    found = []
    for nodes in levels[:-1]:
        start = at - at % FAN_OUT
        found.append(("".join(nodes[start:at]), "".join(nodes[at + 1 : start + FAN_OUT])))
        at //= FAN_OUT
    return found


def fold(node: str, steps: list[tuple[str, str]]) -> str:
    """Node at the end of ``steps``, recomputed from ``node`` and the siblings of each step."""
    for left, right in steps:
        node = digest([left, node, right])
    return node


def superblock_roots(nodes: DataFrame) -> DataFrame:
    """Reduce every superblock of ``tree``, ``position``, ``size`` and ``node`` to its root."""

    def run(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iat[0])
        top = levels_of(block.sort_values("position")["node"].tolist(), size)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "position": [key[1]], "size": [-(-size // SUPERBLOCK)], "node": [top]})

    blocks = nodes.select("tree", "position", "size", "node").groupBy("tree", _block())
    return blocks.applyInPandas(run, "tree string, position long, size long, node string")


def _block() -> Column:
    return F.floor(F.col("position") / SUPERBLOCK).alias("block")


# One row for each step from a superblock's root to the root of all: ``over`` tells a step above the sources.
OUTER = "tree string, block long, step int, over boolean, left string, right string"


def _outer_steps(outer: pd.DataFrame) -> tuple[list[tuple[str, str]], int]:
    """Steps above a superblock in order, and how many of them lie within its source."""
    outer = outer.sort_values("step")
    return list(zip(outer["left"], outer["right"])), int((~outer["over"].astype(bool)).sum())


def steps_below(nodes: DataFrame, outer: DataFrame, over: bool) -> DataFrame:
    """Outer steps of the superblocks that ``nodes`` are the roots of (``below_tree`` and ``below_block``)."""

    def run(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        higher, within = _outer_steps(above)
        levels = levels_of(block["node"].tolist(), int(block["size"].iat[0]))
        rows = []
        for at, (tree, number) in enumerate(zip(block["below_tree"], block["below_block"])):
            own = siblings(levels, at)
            for step, (left, right) in enumerate(own + higher):
                rows.append((tree, number, step, over or step >= len(own) + within, left, right))
        return pd.DataFrame(rows, columns=["tree", "block", "step", "over", "left", "right"])

    return nodes.groupBy("tree", _block()).cogroup(outer.groupBy("tree", "block")).applyInPandas(run, OUTER)


def proofs(leaves: DataFrame, outer: DataFrame) -> DataFrame:
    """Root, proof and folded root of every leaf (``doc_id``, ``node`` and ``tampered``, its digest after a change)."""

    def run(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        higher, within = _outer_steps(above)
        levels = levels_of(block["node"].tolist(), int(block["size"].iat[0]))
        subroot = fold(levels[-1][0], higher[:within])
        root = fold(subroot, higher[within:])
        beyond = "".join(left + right for left, right in higher)
        proof, folded = [], []
        for at, leaf in enumerate(block["tampered"]):
            own = siblings(levels, at)
            proof.append(digest([left + right for left, right in own] + [beyond]))
            folded.append(fold(leaf, own + higher))
        found = pd.DataFrame({"doc_id": block["doc_id"], "leaf": block["node"], "subroot": subroot, "root": root})
        return found.assign(proof_sha256=proof, folded_root=folded, verified=[f == root for f in folded])

    # Keys travel as text, since pandas would round large integers beside a NULL.
    blocks = leaves.withColumn("doc_id", F.col("doc_id").cast("string")).groupBy("tree", _block())
    columns = "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    found = blocks.cogroup(outer.groupBy("tree", "block")).applyInPandas(run, columns)
    return found.withColumn("doc_id", F.col("doc_id").cast(leaves.schema["doc_id"].dataType))


def merkle_manifest(docs: DataFrame, tampered: Column, fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")) -> DataFrame:
    """Leaf, root of its source, root of all and proof of every row of ``docs``, each proof checked.

    ``fields`` are the values that a leaf covers; ``doc_id`` orders the leaves of a ``source``. Rows where
    ``tampered`` holds are checked with their text's letters A to Z in lower case, all others as they
    are: ``verified`` is false where the recomputed root differs. NULL values are told from empty
    ones, a NULL source is a source of its own and comes first, as a NULL key does. Rows with the
    same key are ordered by their digest. An empty table gives an empty result.
    """
    changed = [F.translate("text", UPPER, LOWER) if f == "text" else F.col(f) for f in fields]
    leaf = leaf_digest([F.col(f) for f in fields])
    # The mark keeps the order of sources and sets NULL apart.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = docs.select(tree.alias("tree"), "doc_id", leaf.alias("node"), F.when(tampered, leaf_digest(changed)).alias("tampered"))
    leaves = numbered(rows.withColumn("tampered", F.coalesce("tampered", "node")), ["doc_id", "node"], "merkle-leaves")

    # Tables of nodes from the leaves up; each node of a table is the root of a superblock of the one before.
    tables, over = [(leaves, False)], False
    while True:
        below = tables[-1][0]
        sizes = below.agg(F.max("size").alias("nodes"), F.count_distinct("tree").alias("trees")).first()
        if not sizes["nodes"] or (over and sizes["nodes"] <= SUPERBLOCK):
            break
        roots = superblock_roots(below).select("*", F.col("tree").alias("below_tree"), F.col("position").alias("below_block"))
        if not over and sizes["nodes"] <= SUPERBLOCK:
            # Every source has one node left: they are the leaves of the tree above the sources.
            over = True
            roots = numbered(roots.drop("position", "size").withColumn("tree", F.lit("")), ["below_tree"], "merkle-sources")
        tables.append((stored(roots, "merkle-nodes"), over))

    outer = docs.sparkSession.createDataFrame([], OUTER)
    for nodes, above in reversed(tables[1:]):
        outer = stored(steps_below(nodes, outer, above), "merkle-steps")
    return proofs(leaves, outer)
