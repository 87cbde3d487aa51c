"""Near copies of texts by weighted minimum hashing (BagMinHash).

A text is a bag of five-word shingles with their numbers of occurrence. Every shingle owns
Poisson processes over steps of weight that double in length; a point of a process counts for
a text if it lies below the shingle's weight there. The earliest points are the signature: two
texts agree in a place with the probability of their weighted Jaccard similarity. Texts that
agree in a whole band of places become candidates, and each candidate pair is compared on the
full bags. Bags are as large as the texts, so only those of candidates are built again and stored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.row_filter import split_rows
from paddock.llm.storage import stored, temporary_tables

WORDS = 5
SIMILARITY = 0.8
# With 25 bands of 5 places, a pair of similarity 0.8 is missed once in 20,000 times.
BANDS, PLACES = 25, 5
SIGNATURE = BANDS * PLACES
# All members of a bucket up to this size are compared; members of a larger one meet its centre
# first, and then those members of it that are not in their group yet.
SMALL_BUCKET = 40
# Bytes of bags of a large bucket that one task compares with as many others.
BLOCK_BYTES = 8_000_000
MEMO_WORDS = 150_000
_WORD = re.compile(r"\w+")


class WordHashes(dict):
    """64-bit hashes of words, computed once for each."""

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (SplitMix64)."""
    x = (x + np.uint64(0x9E3779B97F4A7C15)).astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: list[str], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of five words in a row and how often each occurs; a shorter text is one shingle."""
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(h) - WORDS + 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(WORDS, len(h))):
        total = mix(total + h[i : i + n])
    return np.unique(total, return_counts=True)


def bag_as_set(shingle: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Sorted 32-bit marks, one for each occurrence of each shingle, so that sets of marks overlap as the bags do."""
    each = np.repeat(shingle, times)
    number = np.arange(len(each)) - np.repeat(np.cumsum(times) - times, times)
    return np.unique((mix(each + number.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32))


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Signature of each bag: SIGNATURE earliest points; infinite for an empty bag."""
    sign = np.full((len(bags), SIGNATURE), np.inf)
    sizes = [len(s) for s, _ in bags]
    doc = np.repeat(np.arange(len(bags)), sizes)
    if not len(doc):
        return sign
    seed, weight = np.concatenate([s for s, _ in bags]), np.concatenate([w for _, w in bags])
    total = np.bincount(doc, weight, len(bags))
    # Step 0 spans weight 0 to 1, step k from 2^(k-1) to 2^k.
    parts = []
    for step in range(int(weight.max() - 1).bit_length() + 1):
        low = 0 if step == 0 else 1 << (step - 1)
        at = np.flatnonzero(weight > low)
        parts.append((doc[at], mix(seed[at] ^ np.uint64(step)), weight[at], np.full(len(at), low), np.full(len(at), max(1, low))))
    doc, seed, weight, low, length = (np.concatenate(x) for x in zip(*parts))
    moment = np.zeros(len(doc))
    # Until then, most texts have a point in every place.
    until = (np.log(SIGNATURE) + 3) / np.maximum(total, 1)
    filled = total == 0
    while not filled.all():
        live = np.flatnonzero((moment <= until[doc]) & ~filled[doc])
        while len(live):
            seed[live] = random = mix(seed[live])
            gap = -np.log(((random >> np.uint64(11)) + np.uint64(1)) / 2.0**53)
            moment[live] += gap / (SIGNATURE * length[live])
            other = mix(~random)
            place = (other & np.uint64(0xFFFFFFFF)) % np.uint64(SIGNATURE)
            height = low[live] + ((other >> np.uint64(32)) / 2.0**32 * length[live]).astype(np.int64)
            counts = np.flatnonzero(height < weight[live])
            np.minimum.at(sign, (doc[live[counts]], place[counts].astype(np.int64)), moment[live[counts]])
            live = live[moment[live] <= until[doc[live]]]
        latest = sign.max(axis=1)
        filled |= latest <= until
        until = np.where(filled, until, np.minimum(latest, 2 * until))
    return sign


def band_keys(sign: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    bits = sign.view(np.uint64).reshape(len(sign), BANDS, PLACES)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sign), BANDS))
    for i in range(PLACES):
        keys = mix(keys ^ bits[:, :, i])
    return keys.view(np.int64)


def text_words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def sketches(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash``, ``words`` (digest of the words in a row) and ``bands`` (keys) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                part = batch.slice(at, 250)
                words = [text_words(t) for t in part.column(2).to_pylist()]
                keys = band_keys(signatures([shingles(w, hashes) for w in words]))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(1),
                        pa.array([hashlib.blake2b(" ".join(w).encode(), digest_size=16).digest() for w in words], pa.binary()),
                        pa.array([k if w else [] for k, w in zip(keys.tolist(), words)], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "text_hash", "words", "bands"],
                )

    return _named_texts(docs, key, text).mapInArrow(run, f"doc_id {_kind(docs, key)}, text_hash long, words binary, bands array<long>")


def _named_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))


def _kind(docs: DataFrame, key: str) -> str:
    return docs.schema[key].dataType.simpleString()


def candidate_bags(docs: DataFrame, compared: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``node`` and ``bag`` (marks) of the texts that ``compared`` names by ``doc_id`` and ``text_hash``.

    Texts that it does not name are passed over where they lie.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                part = batch.slice(at, 250)
                bags = [bag_as_set(*shingles(text_words(t), hashes)).tobytes() for t in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(bags, pa.binary())], names=["doc_id", "text_hash", "bag"])

    keys = stored(compared.select(F.xxhash64("doc_id", "text_hash").alias("key")), "compared-keys")
    texts, _ = split_rows(_named_texts(docs, key, text), F.xxhash64("doc_id", "text_hash"), keys)
    bags = texts.mapInArrow(run, f"doc_id {_kind(docs, key)}, text_hash long, bag binary")
    same = bags["doc_id"].eqNullSafe(compared["doc_id"]) & (bags["text_hash"] == compared["text_hash"])
    # Repeated rows have the same bag.
    return bags.join(compared, same).groupBy("node").agg(F.first("bag").alias("bag"))


def bucket_members(keys: DataFrame) -> DataFrame:
    """Rows of ``node`` and ``band`` whose band holds several nodes, with its ``size``."""
    sizes = stored(keys.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "bucket-sizes")
    return stored(keys.join(sizes, "band"), "bucket-members")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of nodes to compare first.

    In a bucket of up to SMALL_BUCKET nodes every node meets every other. In a larger one, every
    node meets the centre: the node that shares its buckets with most others. Copies of one text
    differ from it in different places, so the text itself lies in most of their buckets.
    """
    small = members.where(F.col("size") <= SMALL_BUCKET)
    a, b = small.select("band", F.col("node").alias("a")), small.select("band", F.col("node").alias("b"))
    near = a.join(b, "band").where("a < b").select("a", "b")
    large = members.where(F.col("size") > SMALL_BUCKET)
    company = stored(large.groupBy("node").agg(F.sum("size").alias("company")), "bucket-company")
    centres = large.join(company, "node").groupBy("band").agg(F.max(F.struct("company", "node")).alias("top"))
    centres = stored(centres.select("band", F.col("top.node").alias("centre")), "bucket-centres")
    star = large.join(centres, "band").where("node <> centre")
    star = star.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
    return near.unionByName(star).distinct()


def links_between_groups(members: DataFrame, roots: DataFrame, bags: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links ``a`` and ``b`` within large buckets between groups which the centres left apart.

    ``roots`` names the group of linked nodes. In every bucket that still holds several groups, the
    nodes outside its largest one meet all others. Tasks compare a block of bags with another
    and return no more links than join the groups of a block, however many pairs are similar.
    """
    large = members.where(F.col("size") > SMALL_BUCKET).join(roots, "node", "left")
    large = stored(large.select("band", "node", F.coalesce("root", "node").alias("root")), "bucket-groups")
    groups = large.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("band")
    groups = groups.agg(F.max(F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    apart = large.join(stored(groups, "divided-buckets"), "band")
    apart = apart.select("band", "node", F.col("root.row").alias("group"), (F.col("root") != F.col("main.root")).alias("outside"))
    apart = stored(apart.join(bags.select("node", F.octet_length("bag").alias("bytes")), "node"), "divided-members")
    # Rows are the blocks of nodes outside the largest group, columns those of all nodes.
    blocks = apart.groupBy("band").agg(
        F.ceil(F.sum(F.when(F.col("outside"), F.col("bytes"))) / BLOCK_BYTES).alias("rows"),
        F.ceil(F.sum("bytes") / BLOCK_BYTES).alias("columns"),
    )
    own = F.xxhash64("node")
    placed = apart.join(stored(blocks, "bucket-blocks"), "band").withColumns({"x": F.pmod(own, "rows"), "y": F.pmod(own, "columns")})
    zero = F.lit(0).cast("long")
    along = F.transform(F.sequence(zero, F.col("columns") - 1), lambda y: F.struct(F.col("x").alias("x"), y.alias("y")))
    down = F.transform(F.sequence(zero, F.col("rows") - 1), lambda x: F.struct(x.alias("x"), F.col("y").alias("y")))
    cells = F.array_distinct(F.when(F.col("outside"), F.concat(along, down)).otherwise(down))
    placed = placed.withColumn("cell", F.explode(cells)).select(
        "band", "cell", "node", "group", (F.col("outside") & (F.col("x") == F.col("cell.x"))).alias("asks"), (F.col("y") == F.col("cell.y")).alias("met")
    )

    def join_groups(block: pa.Table) -> pa.Table:
        marks = [np.frombuffer(b, np.uint32) for b in block["bag"].to_pylist()]
        group, met = block["group"].to_numpy().copy(), np.flatnonzero(block["met"].to_numpy())
        sizes = np.array([len(m) for m in marks])
        known, codes = np.unique(np.concatenate(marks), return_inverse=True)
        ends = np.cumsum(sizes)
        theirs = np.concatenate([codes[ends[i] - sizes[i] : ends[i]] for i in met]) if len(met) else codes[:0]
        starts = np.cumsum(sizes[met]) - sizes[met]
        a, b = [], []
        for one in np.flatnonzero(block["asks"].to_numpy()) if len(met) else ():
            if (group[met] == group[one]).all():
                continue
            flags = np.zeros(len(known), np.int32)
            flags[codes[ends[one] - sizes[one] : ends[one]]] = 1
            both = np.add.reduceat(flags[theirs], starts)
            near = met[both >= similarity * (sizes[met] + sizes[one] - both)]
            for other in near[np.unique(group[near], return_index=True)[1]]:
                if group[other] != group[one]:
                    a.append(one)
                    b.append(other)
                    group[group == group[other]] = group[one]
        nodes = block["node"].combine_chunks()
        return pa.table({"a": nodes.take(pa.array(a, pa.int64())), "b": nodes.take(pa.array(b, pa.int64()))})

    kind = members.schema["node"].dataType.simpleString()
    return placed.join(bags, "node").groupBy("band", "cell").applyInArrow(join_groups, f"a {kind}, b {kind}")


def similar_pairs(pairs: DataFrame, bags: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Those ``pairs`` whose bags overlap by at least ``similarity``; ``bags`` has ``node`` and ``bag``."""

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("bag_a").to_pylist(), batch.column("bag_b").to_pylist()
            found = []
            for x, y in zip(left, right):
                x, y = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
                least, most = sorted((len(x), len(y)))
                both = np.intersect1d(x, y, assume_unique=True).size if least >= similarity * most else 0
                found.append(both / (least + most - both) >= similarity)
            yield batch.select(["a", "b"]).filter(pa.array(found))

    first = pairs.join(bags.select(F.col("node").alias("a"), F.col("bag").alias("bag_a")), "a")
    both = first.join(bags.select(F.col("node").alias("b"), F.col("bag").alias("bag_b")), "b")
    return both.select("a", "b", "bag_a", "bag_b").mapInArrow(overlap, pairs.select("a", "b").schema)


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group of every row of ``docs``: ``doc_id``, ``text_hash``, ``group_id`` (smallest key of its group) and ``kept``.

    Texts of equal words are copies; of different ones, those linked by a similarity of 0.8 or more,
    directly or over others, form a group. ``kept`` marks one row of each group, one with the
    smallest key. Texts without a word (NULL, empty, punctuation) are copies of each other. A NULL
    key is smaller than any other. An empty table gives an empty result.
    """
    rows = stored(sketches(docs, key, text).withColumn("row", F.monotonically_increasing_id()), "sketches", lasting=True)
    with temporary_tables(docs.sparkSession):
        groups = stored(text_groups(docs, rows, key, text), "text-groups", lasting=True)
    return rows.select("doc_id", "text_hash", "row", "words").join(groups, "words").select(
        "doc_id", "text_hash", F.col("root.doc_id").alias("group_id"), (F.col("row") == F.col("root.row")).alias("kept")
    )


def text_groups(docs: DataFrame, rows: DataFrame, key: str, text: str) -> DataFrame:
    """Group (``root``) of every distinct text (``words``) of the sketches ``rows``."""
    node = F.struct("doc_id", "row")
    texts = stored(rows.groupBy("words").agg(F.min(node).alias("node")), "distinct-texts")
    own = texts.select(F.col("node.row").alias("row"), "node")
    keys = rows.select("row", "bands").join(own, "row").select("node", F.explode("bands").alias("band"))
    members = bucket_members(keys)
    pairs = stored(candidate_pairs(members), "candidate-pairs")
    compared = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().select(F.col("node.row").alias("row"), "node")
    compared = stored(rows.select("row", "doc_id", "text_hash").join(compared, "row").drop("row"), "compared-texts")
    bags = stored(candidate_bags(docs, compared, key, text), "compared-bags")
    links = stored(similar_pairs(pairs, bags), "similar-pairs")
    roots = connected_components(links)
    # Every node of a large bucket has met a centre, so its bag is among those at hand.
    further = stored(links_between_groups(members, roots, bags), "further-links")
    if not further.isEmpty():
        roots = connected_components(links.unionByName(further))
    return texts.join(roots, "node", "left").select("words", F.coalesce("root", "node").alias("root"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``docs``, with all columns, one of each group of near copies.

    Rows that agree in key and text are one document and leave one row. Documents of which no row
    has to go stay where they are.
    """
    found = near_copy_groups(docs, key, text).groupBy("doc_id", "text_hash")
    found = found.agg(F.bool_or("kept").alias("__kept"), F.count(F.lit(1)).alias("n")).where("n > 1 or not __kept")
    found = found.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__own"), "__kept")
    found = stored(found, "dropped-documents")
    named = docs.withColumn("__hash", F.xxhash64(text))
    some, others = split_rows(named, F.xxhash64(key, "__hash"), found.select(F.xxhash64("__id", "__own").alias("key")))
    some = some.join(found, F.col(key).eqNullSafe(F.col("__id")) & (F.col("__hash") == F.col("__own")), "left")
    once = some.where("__kept").dropDuplicates([key, "__hash"])
    return others.unionByName(some.where("__kept is null").unionByName(once).select(*others.columns)).drop("__hash")
