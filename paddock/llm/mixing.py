"""Document rates that bring a corpus to target weights of soft domains.

A document belongs to every domain with a probability, which a classifier trained on a labelled
table reads from its words. Projected gradient steps then find rates, none below zero, under
which the expected tokens of each domain match the targets. All work on rows is done by Spark
expressions, within the row; the steps run on one row for each distinct membership, whatever the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import let
from paddock.llm.samples import labelled_sample
from paddock.llm.storage import stored

TRAINING_DOCS = 8_000
# Words that the classifier knows for each domain: those that speak most for it, of the words in at
# least MIN_DOCS sampled documents. A rare domain, or one in several languages, thus has its own.
DOMAIN_WORDS = 200
MIN_DOCS = 5
# Memberships are rounded to this many decimals, so that equal ones can be added up.
DECIMALS = 2
# Largest error of a domain's share at which the steps end, and trials where no rates come so close.
CLOSE = 1e-4
TRIALS = 40
# Keeps steps finite where documents cannot tell domains apart or targets are out of reach.
RIDGE = 1e-6


def _words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")


def _numbers(values: list[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _dot(a: Column, b: Column) -> Column:
    return _total(F.zip_with(a, b, lambda x, y: x * y))


def word_evidence(sample: DataFrame) -> tuple[dict[str, list[float]], dict[str, float]]:
    """Log-likelihood ratios of each telling word against the corpus, one for each domain, and the
    domains with the logarithm of their share, from rows of ``text`` and ``label``.

    No more than DOMAIN_WORDS words for each domain reach the driver.
    """
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    names = sorted(sizes)
    total = sum(sizes.values())
    seen = sample.select("label", F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).where("word <> ''")
    each = [F.count(F.when(F.col("label") == n, 1)) for n in names]
    counts = seen.groupBy("word").agg(F.count(F.lit(1)).alias("n"), *[c.alias(f"n{i}") for i, c in enumerate(each)])
    weights = [
        F.log((F.col(f"n{i}") + 0.5 * sizes[n] / total) / (sizes[n] + 0.5) * total / (F.col("n") + 0.5)).alias(f"w{i}")
        for i, n in enumerate(names)
    ]
    known = counts.where(F.col("n") >= MIN_DOCS).select("*", *weights)
    telling = F.posexplode(F.array(*[F.col(f"n{i}") * F.col(f"w{i}") for i in range(len(names))])).alias("domain", "telling")
    known = known.select("word", *[f"w{i}" for i in range(len(names))], telling)
    best = F.row_number().over(Window.partitionBy("domain").orderBy(F.desc("telling"), "word"))
    known = known.withColumn("place", best).where(F.col("place") <= DOMAIN_WORDS).drop("domain", "telling", "place").distinct()
    words = {r["word"]: list(r)[1:] for r in known.orderBy("word").collect()}
    return words, {n: math.log(sizes[n] / total) for n in names}


def memberships(text: Column, words: dict[str, list[float]], domains: dict[str, float]) -> Column:
    """Number of words of ``text`` (``n_tokens``) and the probability of each domain (``m``), as a struct."""
    prior = _numbers(list(domains.values()))
    if words:
        known = F.array(*[F.lit(w) for w in words])
        weights = F.map_from_arrays(known, F.array(*[_numbers(w) for w in words.values()]))

    def add(sums: Column, word: Column) -> Column:
        return F.zip_with(sums, F.element_at(weights, word), lambda a, b: a + b)

    def scale(sums: Column) -> Column:
        odds = let(F.array_max(sums), lambda top: F.transform(sums, lambda s: F.exp(s - top)))
        return let(odds, lambda e: let(_total(e), lambda total: F.transform(e, lambda x: F.round(x / total, DECIMALS))))

    def read(found: Column) -> Column:
        # Only the few words of the text that are known are looked up.
        sums = F.aggregate(F.array_intersect(found, known), prior, add) if words else prior
        empty = F.array_contains(found, "").cast("long")
        blanks = F.when(empty > 0, F.size(F.filter(found, lambda w: w == ""))).otherwise(0)
        return F.struct((F.size(found) - blanks).cast("long").alias("n_tokens"), let(sums, scale).alias("m"))

    return let(_words(text), read)


def _rate(m: Column, slope: list[float]) -> Column:
    """Rate of a document with memberships ``m`` after ``slope``, the sum of all steps; never below zero."""
    return F.greatest(F.lit(0.0), F.lit(1.0) - _dot(m, _numbers(slope)))


def fit_slope(cells: DataFrame, targets: list[float]) -> list[float]:
    """Sum of projected gradient steps on the squared error of the domains' expected tokens.

    ``cells`` has ``m`` and ``tokens``. Every step goes down the gradient, scaled by the overlap of the domains
    among documents that are still in, and rates are projected to zero or more only after all steps
    are added up. The steps therefore lead to the targets wherever such rates can reach them, with
    rates as near to one as can be. A step that gains too little is halved. Each trial is one Spark
    aggregation; the driver sees a few numbers for each domain.
    """
    k = range(len(targets))
    tokens, m = F.col("tokens"), F.col("m")
    total = cells.agg(F.sum("tokens")).first()[0]
    if not total:
        return [0.0 for _ in k]

    def trial(slope: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Domains' shares and overlap at ``slope``, and the objective that every step lowers."""
        rate = F.col("rate")
        kept = F.when(rate > 0, tokens).otherwise(0)
        sums = cells.select("tokens", "m", _rate(m, slope.tolist()).alias("rate")).agg(
            *[F.sum(tokens * rate * m[i]) for i in k], *[F.sum(kept * m[i] * m[j]) for i in k for j in k], F.sum(tokens * rate * rate)
        )
        found = np.array(sums.first(), float) / total
        objective = found[-1] / 2 + slope @ targets + RIDGE / 2 * slope @ slope
        return found[: len(k)], found[len(k) : -1].reshape(len(k), -1), objective

    slope = np.zeros(len(k))
    share, overlap, value = trial(slope)
    trials = 1
    while np.abs(share - targets).max() > CLOSE and trials < TRIALS:
        gradient = share - targets - RIDGE * slope
        step = np.linalg.solve(overlap + RIDGE * np.eye(len(k)), gradient)
        while trials < TRIALS:
            found = trial(slope + step)
            trials += 1
            if found[2] <= value - 1e-4 * gradient @ step:
                slope, (share, overlap, value) = slope + step, found
                break
            step = step / 2
    return slope.tolist()


def fit_mixing(docs: DataFrame, labels: DataFrame, targets: dict[str, float]) -> Callable[[Column], Column]:
    """Expression that gives a text its ``n_tokens``, ``rate`` and ``domains``, as ``mix_to_targets`` describes them."""
    sample = stored(labelled_sample(docs, labels, "domain", TRAINING_DOCS), "mixing-sample")
    words, domains = word_evidence(sample) if not sample.isEmpty() else ({}, {})
    wanted = [max(0.0, targets.get(n, 0.0)) for n in domains]
    if not sum(wanted):
        none = F.create_map().cast("map<string,double>")
        return lambda text: F.struct(
            F.size(F.filter(_words(text), lambda w: w != "")).cast("long").alias("n_tokens"), F.lit(1.0).alias("rate"), none.alias("domains")
        )
    known = docs.select(memberships(F.col("text"), words, domains).alias("k")).select("k.*")
    cells = stored(known.groupBy("m").agg(F.sum("n_tokens").alias("tokens")), "membership-cells")
    slope = fit_slope(cells, [w / sum(wanted) for w in wanted])
    names = F.array(*[F.lit(n) for n in domains])

    def mix(text: Column) -> Column:
        return let(
            memberships(text, words, domains),
            lambda k: F.struct(k["n_tokens"].alias("n_tokens"), _rate(k["m"], slope).alias("rate"), F.map_from_arrays(names, k["m"]).alias("domains")),
        )

    return mix


def mix_to_targets(docs: DataFrame, labels: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Rate of every document under which domains reach their target shares of all tokens.

    ``labels`` has ``doc_id`` and ``domain`` for some documents. ``targets`` are relative weights; a domain
    without labels cannot be recognised and is left out, a labelled one without a target gets
    none, which it can only come close to. Returns one row per input row: ``doc_id``, ``text_hash``, ``n_tokens``, ``rate`` (1 keeps the
    document once) and ``domains`` (probability of each). Without any label, or where no target names
    a labelled domain, all rates are 1. NULL and empty texts have no token and the prior's
    probabilities. Repeated rows have the same rate; an empty table gives an empty result.
    """
    mixed = fit_mixing(docs, labels, targets)(F.col("text"))
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), mixed.alias("mixed")).select("doc_id", "text_hash", "mixed.*")


def repeat_to_targets(docs: DataFrame, labels: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Repeat or drop whole documents so that each occurs as often as its rate says, on average.

    Rates are those of ``mix_to_targets`` and are worked out within the row, so no document moves. The
    part of a rate after the point is a chance, drawn from a hash of the document, so a repeated run
    gives the same rows, and repeated rows share their fate. Columns stay as they are.
    """
    rate = fit_mixing(docs, labels, targets)(F.col("text"))["rate"]
    chance = F.pmod(F.xxhash64("doc_id", F.xxhash64("text"), F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    copies = let(rate, lambda r: (F.floor(r) + (chance < r - F.floor(r)).cast("long")).cast("int"))
    repeated = docs.select(*[F.col(f"`{c}`") for c in docs.columns], F.explode(F.array_repeat(F.lit(0), copies)).alias("__copy"))
    return repeated.drop("__copy")
