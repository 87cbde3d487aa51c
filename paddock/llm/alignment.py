"""Alignment of the tokens that two vocabularies cut a text into.

Both vocabularies keep every byte, so a token is a range of bytes. Within an Arrow batch the
tokens of all documents lie one after the other; an as-of merge keyed by document finds for each
token start the other side's token that covers it. The pairs of both directions together are all
overlaps, and places where tokens of both sides end cut a text into groups. How often two tokens
meet across the corpus is counted and looked up by Spark.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.byte_pairs import byte_symbols
from paddock.llm.storage import stored
from paddock.operators.joins import join_small

# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of texts that are aligned at a time; a longer text is aligned alone.
BATCH_CHARS = 500_000
# Pairs of tokens with their counts that are broadcast; more than these are joined by a shuffle.
BROADCAST_PAIRS = 5_000_000


class Vocabularies:
    """Encoders of both sides and the bytes of their tokens."""

    def __init__(self, byte_json: str, piece_model: bytes):
        import sentencepiece
        import tiktoken

        spec = json.loads(byte_json)
        special = {t["content"] for t in spec["added_tokens"]}
        value = {c: b for b, c in enumerate(byte_symbols())}
        ranks = {bytes(map(value.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        # Ids follow the order of merges, so they serve as ranks; special tokens are plain text.
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, side))) for side in (self.a_bytes, self.b_bytes))
        # Ids as text with each mark that may follow them.
        self.a_marked, self.b_marked = (
            np.array([[f"{i}{mark}" for i in range(len(side))] for mark in (",", "|", ";", "")], object)
            for side in (self.a_bytes, self.b_bytes)
        )

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both sides; none where a side does not give back the text with a space before it."""
        none = np.empty(0, np.int64)
        a = [self.a.encode_to_numpy(f" {t}") if t else none for t in texts]
        b = self.b.encode([t or "" for t in texts], num_threads=1)
        for i, t in enumerate(texts):
            whole = f" {t}".encode() if t else b""
            # Side a has a token for every byte, so only its length can differ.
            if self.a_sizes[a[i]].sum() == len(whole) and whole == b"".join(map(self.b_bytes.__getitem__, b[i])):
                b[i] = np.array(b[i], np.int64)
            else:
                a[i] = b[i] = none
        return a, b


def _flat(ids: list[np.ndarray], sizes: np.ndarray) -> pd.DataFrame:
    """``doc``, ``id``, ``start`` and ``end`` of every token; bytes are numbered through all documents."""
    token = np.concatenate(ids).astype(np.int64)
    end = np.cumsum(sizes[token])
    doc = np.repeat(np.arange(len(ids)), list(map(len, ids)))
    return pd.DataFrame({"doc": doc, "id": token, "start": end - sizes[token], "end": end, "place": np.arange(len(token))})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places of all tokens of ``a`` and ``b`` whose bytes overlap."""
    right = ["doc", "start", "place"]
    in_b = pd.merge_asof(a[right], b[right].assign(begin=b["start"]), on="start", by="doc", suffixes=("_a", "_b"))
    in_a = pd.merge_asof(b[right], a[right].assign(begin=a["start"]), on="start", by="doc", suffixes=("_b", "_a"))
    # Tokens that start together have been found from the other side.
    in_a = in_a[in_a["start"] != in_a["begin"]]
    return tuple(np.concatenate([in_b[p].to_numpy(), in_a[p].to_numpy()]) for p in ("place_a", "place_b"))


def align_texts(texts: list[str | None], sides: Vocabularies) -> dict[str, list]:
    """Columns of ``align_tokens`` for some texts."""
    a_ids, b_ids = sides.encode(texts)
    a, b = _flat(a_ids, sides.a_sizes), _flat(b_ids, sides.b_sizes)
    docs = np.arange(len(texts) + 1)
    place_a, place_b = overlaps(a, b)
    doc = a["doc"].to_numpy()[place_a]
    n_links = np.bincount(doc, minlength=len(texts))
    # Links of a document with the same two ids become one pair and the number of its links.
    own_a, own_b, size = a["id"].to_numpy()[place_a], b["id"].to_numpy()[place_b], len(sides.b_bytes)
    pair, times = np.unique((doc * len(sides.a_bytes) + own_a) * size + own_b, return_counts=True)
    pair, own_b = np.divmod(pair, size)
    pair_doc, own_a = np.divmod(pair, len(sides.a_bytes))
    pair = (own_a << 32) | own_b
    pair_ends = np.searchsorted(pair_doc, docs)

    cuts = np.intersect1d(a["end"], b["end"], assume_unique=True)
    cut_doc = a["doc"].to_numpy()[np.searchsorted(a["end"].to_numpy(), cuts)]
    # In the order of groups, and in a group the first side's tokens before the other's.
    block = np.concatenate([2 * np.searchsorted(cuts, a["end"]), 2 * np.searchsorted(cuts, b["end"]) + 1])
    order = np.argsort(block, kind="stable")
    block, own_doc = block[order], np.concatenate([a["doc"], b["doc"]])[order]
    after = np.r_[block[1:], -1]
    mark = np.select([np.r_[own_doc[1:], -1] != own_doc, after == block, after // 2 == block // 2], [3, 0, 1], 2)
    words = np.empty(len(order), object)
    from_a = order < len(a)
    words[from_a] = sides.a_marked[mark[from_a], a["id"].to_numpy()[order[from_a]]]
    words[~from_a] = sides.b_marked[mark[~from_a], b["id"].to_numpy()[order[~from_a] - len(a)]]
    words, ends = words.tolist(), np.searchsorted(own_doc, docs).tolist()
    return {
        "n_a": pa.array(list(map(len, a_ids)), pa.int64()),
        "n_b": pa.array(list(map(len, b_ids)), pa.int64()),
        "n_groups": pa.array(np.bincount(cut_doc, minlength=len(texts))),
        "n_links": pa.array(n_links),
        "groups": pa.array(["".join(words[s:e]) for s, e in zip(ends, ends[1:])], pa.string()),
        "pairs": pa.ListArray.from_arrays(pa.array(pair_ends, pa.int32()), pa.array(pair, pa.int64())),
        "times": pa.ListArray.from_arrays(pa.array(pair_ends, pa.int32()), pa.array(times, pa.int32())),
    }


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every whole text with a space before it, by two vocabularies, set against each other.

    ``byte_tokenizer`` is a byte-level tokenizer file (side a), ``piece_model`` a SentencePiece model with
    byte fallback (side b). Returns one row per input row: ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``,
    ``n_links`` (overlapping tokens), ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``), ``pairs`` (each two ids that
    overlap, as ``a * 2**32 + b``) and ``times`` (links of each). Special tokens in a text are plain
    text. NULL and empty texts, and those that a vocabulary changes, have no tokens. Repeated rows are
    aligned like any other; an empty table gives an empty result.
    """
    with open(byte_tokenizer, encoding="utf-8") as a, open(piece_model, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = None
        for batch in batches:
            sides = sides or Vocabularies(*files.value)
            sizes = pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy()
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_CHARS)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(start, end - start)
                found = align_texts(part.column(1).to_pylist(), sides)
                yield pa.RecordBatch.from_arrays([part.column(0), *found.values()], names=["doc_id", *found])

    kind = docs.schema[key].dataType.simpleString()
    columns = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
    return docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, f"doc_id {kind}, {columns}")


def count_links(aligned: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``times`` by how common a row's links are in the whole corpus.

    The count of a pair is the number of rows that hold it. ``n_best`` counts the links whose pair has the
    highest count of all with the same id of side a, ties included; ``count_sum`` adds up the counts of
    all links. Rows without links have zeros.
    """
    others = [c for c in aligned.columns if c not in ("pairs", "times")]
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    highest = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = stored(counts.select("pair", "n", (F.col("n") == highest).cast("int").alias("best")), "pair-counts")
    links = rows.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    links = join_small(links, counts, "pair", max_rows=BROADCAST_PAIRS, max_bytes=None).groupBy("row")
    sums = links.agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    found = rows.select("row", *others).join(sums, "row", "left")
    return found.select(*others, F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"))
