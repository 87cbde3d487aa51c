"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its evidence is its own shape (letters, capitals, symbols, repeated
words, length) and that of the lines beside it; transition weights tie neighbouring labels
together. The model is fitted on a bounded sample of labelled documents. A document's score is
the mean probability of its lines to be good, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paddock.llm.samples import labelled_sample

TRAINING_DOCS = 3_000
# Longer documents are scored like any other but don't train the model.
TRAINING_LINES = 200
BINS = 10
_LOWER, _UPPER, _DIGIT = bytes(range(97, 123)), bytes(range(65, 91)), bytes(range(48, 58))
_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ",.'-")
SHAPES = 8


def line_shapes(lines: list[str]) -> np.ndarray:
    """Bins of the features of each line: a row of SHAPES numbers below BINS."""
    rows = []
    for line in lines:
        data, words = line.encode(), line.split()
        size, count = len(data) or 1, len(words) or 1
        rows.append((
            (size - len(data.translate(None, _UPPER))) / size,
            (size - len(data.translate(None, _LOWER))) / size,
            4 * (size - len(data.translate(None, _DIGIT))) / size,
            4 * (size - len(data.translate(None, _PUNCTUATION))) / size,
            len(set(words)) / count,
            2 * sum(map(eq, words, words[1:])) / count,
            size / count / 25,
            np.log2(count) / 12,
        ))
    return np.clip(np.array(rows).reshape(-1, SHAPES) * BINS, 0, BINS - 1).astype(np.uint8)


def text_lines(text: str | None) -> list[str]:
    """Lines that hold more than white space; one empty line if there are none."""
    return [x for x in (text or "").split("\n") if x and not x.isspace()] or [""]


def _evidence(shapes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Index of the weights that speak for each line: its own, the previous and the next line's
    bins and a constant. ``starts`` are the first lines of documents."""
    n = len(shapes)
    own = shapes.astype(np.int64) + BINS * np.arange(SHAPES)
    none = np.full((1, SHAPES), 3 * SHAPES * BINS)
    before = np.vstack([none, own[:-1] + SHAPES * BINS])
    after = np.vstack([own[1:] + 2 * SHAPES * BINS, none])
    before[starts] = none
    after[np.r_[starts[1:], n] - 1] = none
    return np.hstack([own, before, after, np.full((n, 1), 3 * SHAPES * BINS + 1)])


WEIGHTS = 3 * SHAPES * BINS + 2


@dataclass
class LineField:
    """Weights of the field: evidence for a good line, and gains for each pair of neighbouring labels."""

    weights: np.ndarray
    moves: np.ndarray

    def marginals(self, evidence: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each line to be good, and summed probabilities of neighbouring label pairs."""
        good = self.weights[evidence].sum(axis=1)
        score = np.stack([np.zeros_like(good), good], axis=1)
        lengths = np.diff(np.r_[starts, len(good)])
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        # Of the documents in order of length, so many reach line t.
        reach = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right") if len(lengths) else []
        ahead, back = score.copy(), np.zeros_like(score)
        for t, n in enumerate(reach[1:], 1):
            at = starts[:n] + t
            ahead[at] += np.logaddexp(ahead[at - 1, :1] + self.moves[0], ahead[at - 1, 1:] + self.moves[1])
        for t in range(len(reach) - 1, 0, -1):
            at = starts[: reach[t]] + t
            onward = score[at] + back[at]
            back[at - 1] = np.logaddexp(onward[:, :1] + self.moves[:, 0], onward[:, 1:] + self.moves[:, 1])
        both = ahead + back
        total = np.logaddexp(both[:, 0], both[:, 1])
        pairs = np.zeros((2, 2))
        later = np.ones(len(good), bool)
        later[starts] = False
        later = np.flatnonzero(later)
        for a in (0, 1):
            for b in (0, 1):
                pairs[a, b] = np.exp(ahead[later - 1, a] + self.moves[a, b] + score[later, b] + back[later, b] - total[later]).sum()
        return np.exp(both[:, 1] - total), pairs


def fit_field(docs: list[tuple[np.ndarray, int]], steps: int = 70, relabels: int = 1) -> LineField:
    """Fit the field to documents given as line shapes and a label (1 good, 0 bad).

    All lines of good documents are good. Those of bad documents start as bad; after each fit,
    those that the field takes for good become good, unless none would be left.
    """
    field = LineField(np.zeros(WEIGHTS), np.zeros((2, 2)))
    if not docs:
        return field
    sizes = np.array([len(s) for s, _ in docs])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    owner = np.repeat(np.arange(len(docs)), sizes)
    evidence = _evidence(np.vstack([s for s, _ in docs]), starts)
    good_doc = np.array([y for _, y in docs])[owner] > 0
    label = good_doc.copy()
    for _ in range(relabels + 1):
        _ascend(field, evidence, starts, label, steps)
        p, _ = field.marginals(evidence, starts)
        bad_left = np.bincount(owner, ~good_doc & (p < 0.5), len(docs)) > 0
        label = good_doc | ((p >= 0.5) & bad_left[owner])
    return field


def _ascend(field: LineField, evidence: np.ndarray, starts: np.ndarray, label: np.ndarray, steps: int) -> None:
    """Adam steps on the log-likelihood of ``label``, with a small pull to zero."""
    n, width = evidence.shape
    later = np.ones(n, bool)
    later[starts] = False
    later = np.flatnonzero(later)
    seen_pairs = np.bincount(2 * label[later - 1] + label[later], minlength=4).reshape(2, 2)
    theta = np.r_[field.weights, field.moves.ravel()]
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        field.weights, field.moves = theta[:WEIGHTS], theta[WEIGHTS:].reshape(2, 2)
        p, pairs = field.marginals(evidence, starts)
        pull = np.bincount(evidence.ravel(), np.repeat(label - p, width), WEIGHTS)
        slope = np.r_[pull, (seen_pairs - pairs).ravel()] / n - 1e-4 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    field.weights, field.moves = theta[:WEIGHTS], theta[WEIGHTS:].reshape(2, 2)


def train_field(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_DOCS) -> LineField:
    """Fit the field to at most ``rows`` documents that ``labels`` (``doc_id`` and ``label``) covers.

    Executors turn the sampled texts into line shapes; only those reach the driver.
    """

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [text_lines(t) for t in batch.column(0).to_pylist()]
            use = [i for i, x in enumerate(lines) if len(x) <= TRAINING_LINES]
            yield pa.RecordBatch.from_arrays(
                [pa.array([line_shapes(lines[i]).tobytes() for i in use], pa.binary()), batch.column(1).take(pa.array(use, pa.int64())).cast(pa.int64())],
                names=["shapes", "label"],
            )

    sample = labelled_sample(docs, labels, label, rows).mapInArrow(shapes, "shapes binary, label long").collect()
    sample.sort(key=lambda r: (r["shapes"], r["label"]))
    return fit_field([(np.frombuffer(r["shapes"], np.uint8).reshape(-1, SHAPES), r["label"]) for r in sample])


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """Add ``score`` to ``doc_id`` and ``text``: the length-weighted mean probability of good lines.

    NULL and empty texts count as one empty line; repeated rows get equal scores. Returns
    ``doc_id`` and ``score`` (0 to 1), one row per input row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(text_scores(field, part.column(1).to_pylist()))], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def drop_low_quality(docs: DataFrame, field: LineField, least: float = 0.5) -> DataFrame:
    """Rows of ``docs``, with all columns, whose text scores at least ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield part.filter(pa.array(text_scores(field, part.column("text").to_pylist()) >= least))

    return docs.mapInArrow(run, docs.schema)


def text_scores(field: LineField, texts: list[str | None]) -> np.ndarray:
    """Score of each text of a list."""
    lines = [text_lines(t) for t in texts]
    sizes = np.array([len(x) for x in lines])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    flat = [x for own in lines for x in own]
    p, _ = field.marginals(_evidence(line_shapes(flat), starts), starts)
    weight = np.array([max(1, len(x)) for x in flat], float)
    return np.clip(np.add.reduceat(p * weight, starts) / np.add.reduceat(weight, starts), 0, 1)
