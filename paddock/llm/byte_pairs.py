"""Byte-pair encoding and decoding of whole texts.

The vocabulary is a tokenizer file whose words end in a marker (lower-cased text, white
space dropped). Spark spreads the texts; inside a task the words of an Arrow batch that
were not met before are merged together in NumPy: their symbols lie in one flat array, each
round looks up the rank of every neighbouring pair by binary search in the sorted pair keys
and merges the lowest-ranked pair of each word. Known words come from a bounded memo.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# Words a task remembers before it starts afresh; about 50 MB.
MEMO_WORDS = 150_000
# Characters of new words merged in one flat array; a longer word is merged alone.
MERGE_CHARS = 2_000_000
NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: printable Latin-1 bytes stand for
    themselves, the others take the code points from 256 on, in order."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class PairMerges:
    """Arrays of a byte-pair vocabulary with end-of-word symbols."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        suffix = model["end_of_word_suffix"] or ""
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.first = np.array([vocab[c] for c in byte_symbols()], dtype=np.int64)
        self.last = np.array([vocab[c + suffix] for c in byte_symbols()], dtype=np.int64)
        self.base = max(self.tokens) + 1
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in pairs], dtype=np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order, made[order]

    def merge(self, words: list[str]) -> list[list[int]]:
        """Token ids of each non-empty word."""
        out: list[list[int]] = []
        start = 0
        while start < len(words):
            end, chars = start, 0
            while end < len(words) and (end == start or chars + len(words[end]) <= MERGE_CHARS):
                chars += len(words[end])
                end += 1
            out += self._merge_flat(words[start:end])
            start = end
        return out

    def _merge_flat(self, words: list[str]) -> list[list[int]]:
        data = [w.encode() for w in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        flat = np.frombuffer(b"".join(data), np.uint8)
        ends = np.cumsum(sizes) - 1
        symbols = self.first[flat]
        symbols[ends] = self.last[flat[ends]]
        owner = np.repeat(np.arange(len(words)), sizes)
        result: list[list[int]] = [[] for _ in words]
        while len(symbols):
            rank, made = self._pair_ranks(symbols, owner)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(rank, starts)
            lengths = np.diff(np.r_[starts, len(owner)])
            done = np.repeat(lowest == NO_RANK, lengths)
            if done.any():
                for s, n in zip(starts[lowest == NO_RANK], lengths[lowest == NO_RANK]):
                    result[owner[s]] = symbols[s : s + n].tolist()
            hit = (rank == np.repeat(lowest, lengths)) & ~done
            hit = _leftmost(hit)
            symbols = np.where(hit, made, symbols)
            keep = ~done
            keep[1:] &= ~hit[:-1]
            symbols, owner = symbols[keep], owner[keep]
        return result

    def _pair_ranks(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of the pair that starts at each position."""
        rank = np.full(len(symbols), NO_RANK)
        made = np.zeros(len(symbols), dtype=np.int64)
        if len(symbols) > 1:
            pair = symbols[:-1] * self.base + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            found = np.flatnonzero((self.keys[at] == pair) & (owner[:-1] == owner[1:]))
            rank[found], made[found] = self.ranks[at[found]], self.made[at[found]]
        return rank, made


def _leftmost(hit: np.ndarray) -> np.ndarray:
    """Of hits that touch each other (``aaa``), every second one from the left."""
    at = np.flatnonzero(hit)
    if len(at) < 2 or not (np.diff(at) == 1).any():
        return hit
    run_start = np.r_[True, np.diff(at) != 1]
    first = np.maximum.accumulate(np.where(run_start, np.arange(len(at)), 0))
    out = np.zeros_like(hit)
    out[at[(np.arange(len(at)) - first) % 2 == 0]] = True
    return out


class TextCoder:
    """Encodes and decodes texts of one task, with a memo of the words met."""

    def __init__(self, merges: PairMerges):
        self.merges = merges
        self.numbers = [str(i) for i in range(merges.base)]
        self.ids: dict[str, str] = {}
        self.decoded: dict[str, str] = {}
        self.specials = re.compile("(" + "|".join(map(re.escape, merges.special)) + ")") if merges.special else None

    def chunks(self, text: str) -> list[str]:
        """Pieces of the normalised text between spaces; special tokens keep a space before them."""
        if not self.specials or "<|" not in text:
            return normalised_chunks(text)
        out: list[str] = []
        for i, part in enumerate(self.specials.split(text)):
            out += [f" {part}"] if i % 2 else normalised_chunks(part)
        return out

    def learn(self, group: list[list[str]]) -> None:
        """Put the pieces that the memo lacks into it; all their new words are merged together."""
        if len(self.ids) > MEMO_WORDS:
            self.ids.clear()
            self.decoded.clear()
        new = set(chain.from_iterable(group)).difference(self.ids)
        special = {c for c in new if c[0] == " "}
        mixed = {c: self.merges.split.findall(c) for c in new - special if not c.isalpha()}
        words = [w for w in new.difference(special, mixed).union(*mixed.values()) if w not in self.ids]
        for word, got in zip(words, self.merges.merge(words)):
            self._keep(word, got)
        for c, parts in mixed.items():
            self.ids[c] = " ".join([self.ids[w] for w in parts])
            self.decoded[c] = " ".join([self.decoded[w] for w in parts])
        for c in special:
            self._keep(c, [self.merges.special[c[1:]]])

    def _keep(self, word: str, ids: list[int]) -> None:
        self.ids[word] = " ".join([self.numbers[i] for i in ids])
        self.decoded[word] = " ".join([self.merges.tokens[i] for i in ids])

    def code(self, texts: list[str | None]) -> Iterator[tuple[str, str]]:
        """Of each text, its ids and its decoded tokens, both joined by spaces."""
        group: list[list[str]] = []
        size = 0
        for text in texts:
            group.append(self.chunks(text or ""))
            size += len(group[-1])
            if size >= MEMO_WORDS:
                yield from self._code(group)
                group, size = [], 0
        yield from self._code(group)

    def _code(self, group: list[list[str]]) -> Iterator[tuple[str, str]]:
        self.learn(group)
        for chunks in group:
            yield " ".join(map(self.ids.__getitem__, chunks)), " ".join(map(self.decoded.__getitem__, chunks))


# Separators that str.split() takes for white space and the vocabulary's normaliser does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def normalised_chunks(text: str) -> list[str]:
    """Pieces between white space of the composed text in lower case (each character by itself)."""
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    return text.split() if text.isprintable() or not _SEPARATORS.search(text) else regex.findall(r"[\S\x1c-\x1f]+", text)


def code_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns one row per input row: ``key``, ``ids`` (decimal, joined by one space), ``decoded``
    (the tokens of those ids joined by one space, as a vocabulary without a decoder gives them)
    and ``n_tokens``. A NULL text counts as empty and has no token; repeated rows are coded like
    any other; a NULL key is kept. ``tokenizer`` is the path of a tokenizer file, read on the
    driver and sent to the tasks.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = None
        for batch in batches:
            coder = coder or TextCoder(PairMerges(spec.value))
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                coded = list(coder.code(part.column(1).to_pylist()))
                ids, decoded = [c[0] for c in coded], [c[1] for c in coded]
                counts = [i.count(" ") + 1 if i else 0 for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.string()), pa.array(decoded, pa.string()), pa.array(counts, pa.int64())],
                    names=[key, "ids", "decoded", "n_tokens"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, ids string, decoded string, n_tokens long")
