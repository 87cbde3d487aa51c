"""Languages of a text as proportions of a mixture.

A text may hold several languages. Each language is a distribution over hashed three-byte
grams; expectation-maximisation finds the proportions under which the text's grams are
likeliest. A further language is only taken in if it raises the log-likelihood by more than a
penalty that grows with the logarithm of the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.samples import sample_of_each

# Documents of each language to learn from.
TRAINING_DOCS = 2_000
BUCKETS = 1 << 13
# Log-likelihood that a further language must gain, for each unit of log(grams).
PENALTY = 3.0
STEPS = 12
UNKNOWN = "und"
_ONLY_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def gram_counts(text: str) -> np.ndarray:
    """How often each gram bucket occurs in the whole text, in lower case, with words parted by one space."""
    data = b" " + b" ".join(text.lower().encode().translate(_ONLY_LETTERS).split()) + b" "
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    grams = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(19), minlength=BUCKETS)


@dataclass
class LanguageModel:
    """``likelihood`` holds the probability of each bucket (row) in each of ``names`` (column)."""

    names: list[str]
    likelihood: np.ndarray

    def mixture(self, text: str | None) -> dict[str, float]:
        """Proportion of each language found in ``text``; empty without letters or languages."""
        if not self.names or not text or not any(map(str.isalpha, text)):
            return {}
        counts = gram_counts(text)
        at = np.flatnonzero(counts)
        counts, p = counts[at].astype(float), self.likelihood[at]
        total = counts.sum()
        share, _ = _proportions(counts, p, np.full(len(self.names), 1 / len(self.names)))
        order = np.argsort(-share, kind="stable")
        best, known = np.ones(1), counts @ np.log(p[:, order[0]])
        for k in range(2, len(order) + 1):
            start = share[order[:k]] + 1e-3
            found, likely = _proportions(counts, p[:, order[:k]], start / start.sum())
            if likely - known < PENALTY * np.log(total + 1):
                break
            best, known = found, likely
        return {self.names[i]: float(s) for i, s in zip(order, best)}


def _proportions(counts: np.ndarray, p: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, float]:
    """Expectation-maximisation from ``share``: proportions and log-likelihood."""
    total = counts.sum()
    for _ in range(STEPS):
        share = share * ((counts / (p @ share)) @ p) / total
    return share, float(counts @ np.log(p @ share))


def train_languages(docs: DataFrame, rows: int = TRAINING_DOCS) -> LanguageModel:
    """Gram distributions of every ``lang`` value of ``docs``, from about ``rows`` documents of each.

    Tasks count grams; the sums, of bounded number for each language, reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[lang] = sums.get(lang, 0) + gram_counts(text)
        for lang, n in sums.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(n[at])], names=["lang", "bucket", "n"])

    sample = sample_of_each(docs, "lang", rows)
    sums = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect()
    names = sorted({r["lang"] for r in sums})
    counts = np.full((BUCKETS, len(names)), 0.5)
    for r in sums:
        counts[r["bucket"], names.index(r["lang"])] += r["n"]
    return LanguageModel(names, counts / counts.sum(axis=0))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Languages of every whole ``text``, one row per input row.

    ``lang_pred`` is the language with the largest part (``und`` if the text is NULL or has no
    letter, with ``score`` 0), ``score`` its proportion, and ``languages`` the proportions of all found.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mixtures = [shared.value.mixture(t) for t in batch.column(1).to_pylist()]
            best = [max(m.items(), key=lambda x: x[1]) if m else (UNKNOWN, 0.0) for m in mixtures]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([b[0] for b in best], pa.string()),
                    pa.array([min(1.0, b[1]) for b in best], pa.float64()),
                    pa.array([list(m.items()) for m in mixtures], pa.map_(pa.string(), pa.float64())),
                ],
                names=["doc_id", "lang_pred", "score", "languages"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, languages map<string,double>")
