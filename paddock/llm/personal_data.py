"""Personal data in texts: exact rules for four kinds, boosted trees for credentials and loose spellings.

The rules find e-mail addresses, IP addresses, card numbers and phone numbers. Besides, generous
generators propose spans that could be a secret, and e-mail addresses, phone and card numbers in
spellings that the rules miss; they may overlap. Boosted trees judge their format
and the text before them, and a threshold set on documents that the trees did not
learn from decides. Everything that touches text is a Spark expression; the trees are grown on
counts of feature combinations, of which there is a bounded number.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import let

ROUNDS = 30
# Share of spans above the threshold that must be secrets among held-out documents.
PRECISION = 0.9
CONTEXT = 24
# Neighbouring matches of a text that are handled together.
RUN = 256

_LOCAL = "[A-Za-z0-9._%+-]"
# A match starts where its run of characters starts, or right after the match before it: the same
# spans as without that condition, in time that grows with the text.
EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
# Proposals for secrets: long runs of letters and digits, and whatever is assigned to a name.
GENERATORS = (
    r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])[A-Za-z0-9_]{12,}+",
    r"(?<=[=\x22'])[^\s\x22'=]{8,}+",
)

_SPAN = "struct<start:int,stop:int,found:string,before:string>"
_RUN = "struct<at:int,parts:array<struct<gap:string,found:string>>>"


def spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: ``start``, ``stop`` (code points, end exclusive), ``found`` and the text ``before``.

    Spark copies an array to append to it, so matches are placed in runs of RUN: the time for a text with very many
    matches then grows little faster than their number.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("found"))
    length = lambda part: F.char_length(part["gap"]) + F.coalesce(F.char_length(part["found"]), F.lit(0))

    def add_run(state: Column, parts: Column) -> Column:
        end = F.aggregate(parts, state["at"], lambda at, part: at + length(part))
        return F.struct(end.alias("at"), F.array_append(state["out"], F.struct(state["at"].alias("at"), parts.alias("parts"))).alias("out"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.char_length(part["gap"])
        end = state["at"] + length(part)
        span = F.struct(begin.alias("start"), end.alias("stop"), part["found"].alias("found"), F.right(part["gap"], F.lit(CONTEXT)).alias("before"))
        out = F.when(part["found"].isNull(), state["out"]).otherwise(F.array_append(state["out"], span))
        return F.struct(end.alias("at"), out.alias("out"))

    def place_run(parts: Column, at: Column) -> Column:
        none = F.expr(f"cast(array() as array<{_SPAN}>)").alias("out")
        return F.aggregate(parts, F.struct(at.alias("at"), none), add, lambda state: state["out"])

    def place(parts: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(RUN)), lambda first: F.slice(parts, first, F.lit(RUN)))
        no_runs = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{_RUN}>)").alias("out"))
        placed = F.aggregate(runs, no_runs, add_run, lambda state: state["out"])
        several = F.flatten(F.transform(placed, lambda run: place_run(run["parts"], run["at"])))
        return F.when(F.size(parts) <= RUN, place_run(parts, F.lit(0))).otherwise(several)

    return let(parts, place)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the checksum of a card number is right."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of each kind that the rules accept."""
    length = lambda s: F.char_length(_digits(s["found"]))
    keep: dict[str, tuple[str, Callable[[Column], Column]]] = {
        "email": (EMAIL, lambda s: F.lit(True)),
        "ip": (IP, lambda s: s["found"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": (CARD, lambda s: F.when(length(s).between(16, 19), _luhn(_digits(s["found"]))).otherwise(False)),
        "phone": (PHONE, lambda s: length(s).between(8, 15)),
    }
    must = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    digit = text.rlike("[0-9]")
    none = F.expr(f"cast(array() as array<{_SPAN}>)")
    return {k: F.when(must.get(k, digit), F.filter(spans(text, p), ok)).otherwise(none) for k, (p, ok) in keep.items()}


def proposals(text: Column) -> Column:
    """Overlapping spans that could be secrets."""
    found = [F.when(text.rlike("[0-9]"), spans(text, p)).otherwise(F.expr(f"cast(array() as array<{_SPAN}>)")) for p in GENERATORS]
    runs, assigned = found
    return let(runs, lambda runs: F.concat(runs, without(assigned, runs, lambda other, span: other == span)))


def features(span: Column) -> list[Column]:
    """Format and context of a proposed span, as yes-or-no features."""
    found, before = span["found"], span["before"]
    digits = F.char_length(_digits(found))
    return [
        F.char_length(found) >= 16,
        F.char_length(found) >= 30,
        F.char_length(found) >= 80,
        found.rlike("^[0-9a-f]+$"),
        found.rlike("^[0-9A-Z]+$"),
        digits * 4 >= F.char_length(found),
        found.rlike("[a-z]"),
        found.rlike("^[0-9]+$"),
        before.rlike(r"[=:]\s*[\x22']?$"),
        found.rlike(r"[^A-Za-z0-9_]"),
        found.rlike("[0-9][A-Za-z]+[0-9]"),
    ]


def known_secret(span: Column) -> Column:
    """Rule that labels proposals for training: a value assigned to a name that says it is secret, or
    an access key with its fixed prefix. It looks at words that the features do not see."""
    named = span["before"].rlike(r"(?i)(?:password|passwd|pwd|secret|token|api_?key)\s*[=:]\s*[\x22']?$")
    return (named | span["found"].rlike("^(?:AKIA|ASIA)[0-9A-Z]{16}$")) & span["found"].rlike("[0-9]")


@dataclass(frozen=True)
class Loose:
    """Spans of a kind in any spelling: their ``pattern``, a ``sign`` that texts with such spans have, ``features``
    that each speak for the kind, and what is ``known`` of a span: True, False, or NULL to leave it to the trees."""

    pattern: str
    sign: str
    features: Callable[[Column], list[Column]]
    known: Callable[[Column], Column]

    def proposals(self, text: Column) -> Column:
        return F.when(text.rlike(self.sign), spans(text, self.pattern)).otherwise(F.expr(f"cast(array() as array<{_SPAN}>)"))


_AT = r"\x20?[(\[{]\x20?at\x20?[)\]}]\x20?|\x20at\x20"
_DOT = r"\x20?[(\[{]\x20?dot\x20?[)\]}]\x20?|\x20dot\x20"
_GAP = r"[\x20\xa0._/|*\u2010-\u2015-]{1,3}"
# Words and signs before a number that is neither a phone nor a card number.
_COUNTED = r"(?i)(?:[$€£#]|\b(?:order|invoice|isbn|no|nr|id))[.:\x20]*$"


def _email_features(span: Column) -> list[Column]:
    found = span["found"]
    return [
        found.rlike(rf"(?i)(?:\.|{_DOT})[a-z]{{2,}}$"),
        found.rlike(r"(?i)[^a-z](?:com|org|net|edu|gov|info|[a-z]{2})$"),
        # "look at example.com" names a site.
        ~found.rlike(r"(?i)\x20at\x20.*\.[a-z0-9-]+$"),
    ]


def _phone_features(span: Column) -> list[Column]:
    found = span["found"]
    return [
        F.char_length(_digits(found)).between(9, 13),
        found.rlike(r"^\(?[0-9]{3}\)?[^0-9]{0,2}[0-9]{3}[^0-9][0-9]{4}$|^\(?0"),
        ~found.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"),
        ~found.rlike(r"^(?:(?:19|20)[0-9]{2}[./-][0-9]{2}|[0-9]{2}[./-][0-9]{2}[./-](?:19|20)[0-9]{2})"),
        ~span["before"].rlike(_COUNTED),
    ]


def _card_features(span: Column) -> list[Column]:
    found = span["found"]
    return [
        _luhn(_digits(found)),
        found.rlike("^[3-6]"),
        found.rlike(r"^[0-9]+(?:([^0-9]+)[0-9]+(?:\1[0-9]+)*)?$"),
        ~span["before"].rlike(_COUNTED),
    ]


def _known_phone(span: Column) -> Column:
    length, _, not_ip, not_date, not_counted = _phone_features(span)
    named = span["before"].rlike(r"\+[0-9]{1,3}[\x20.-]?$|(?i)\b(?:phone|tel|call|fax|mobile)[.:\x20]*$")
    return F.when(~(not_ip & not_date & not_counted), False).when(named & length, True)


LOOSE = {
    "loose_email": Loose(
        rf"(?i)(?<!{_LOCAL})(?:{_LOCAL}++\x20dot\x20)*+{_LOCAL}++(?:@|{_AT})[a-z0-9-]++(?:(?:\.|{_DOT})[a-z0-9-]++)*+",
        r"(?i)@|\bat\b",
        _email_features,
        lambda s: F.when(~_email_features(s)[0], False).when(F.contains(s["found"], F.lit("@")), True),
    ),
    "loose_phone": Loose(
        r"(?<![0-9A-Za-z])(?:(?:\([0-9]{3}\)[\x20./-]{0,2}|[0-9]{3}[\x20./-]{1,2})[0-9]{3}[\x20./-][0-9]{4}"
        r"|\(?[0-9]{2,5}(?:\)[\x20./-]{0,2}|[\x20./-]{1,2})[0-9]{2,8}(?:[\x20./-]{1,2}[0-9]{2,8}){0,4})(?![0-9A-Za-z])",
        r"[0-9]{2}[\x20()./-]{1,3}[0-9]{2}",
        _phone_features,
        _known_phone,
    ),
    "loose_card": Loose(
        rf"(?<![0-9A-Za-z])(?:[0-9]{{16,19}}|[0-9]{{4}}(?:{_GAP}[0-9]{{4}}){{3}}(?:{_GAP}[0-9]{{1,3}})?"
        rf"|3[47][0-9]{{2}}{_GAP}[0-9]{{6}}{_GAP}[0-9]{{5}})(?![0-9A-Za-z])",
        "[0-9]{4}",
        _card_features,
        lambda s: F.when(~_luhn(_digits(s["found"])), False).when(s["found"].rlike(rf"^{CARD}$"), True),
    ),
}
# Weight of the assumption that a loose span needs all features of its kind, in spans of the table.
ASSUMED = 20


@dataclass
class SecretTrees:
    """Trees of two questions (feature numbers ``a`` and ``b``, four leaves) and the threshold on their sum.

    ``loose`` has the trees of each kind of loosely spelled spans.
    """

    trees: list[tuple[int, int, list[float]]]
    threshold: float
    loose: dict[str, SecretTrees] = field(default_factory=dict)

    def score(self, bits: tuple[bool, ...]) -> float:
        return sum(leaf[2 * bits[a] + bits[b]] for a, b, leaf in self.trees)

    def accepts(self, span: Column, judged: Callable[[Column], list[Column]] = features) -> Column:
        """Whether the sum of the leaves reaches the threshold."""
        if not self.trees:
            return F.lit(False)
        bits = judged(span)
        leaves = [
            F.when(bits[a], F.when(bits[b], leaf[3]).otherwise(leaf[2])).otherwise(F.when(bits[b], leaf[1]).otherwise(leaf[0]))
            for a, b, leaf in self.merged()
        ]
        return sum(leaves[1:], leaves[0]) >= self.threshold

    def merged(self) -> list[tuple[int, int, list[float]]]:
        """Trees with the same questions as one."""
        sums: dict[tuple[int, int], list[float]] = {}
        for a, b, leaf in self.trees:
            sums[a, b] = [x + y for x, y in zip(sums.get((a, b), [0.0] * 4), leaf)]
        return [(a, b, leaf) for (a, b), leaf in sums.items()]


def train_trees(docs: DataFrame) -> SecretTrees:
    """Grow trees on the proposals in all documents, counted by their features.

    Half of the documents, chosen by a hash of their text, grow the trees; the other half sets the
    threshold. Where one half holds no secret, all documents serve for both. Without proposals of
    both labels there is no tree, and nothing is accepted.
    """
    text = F.col("text")

    def judged(kind: str, proposed: Column, known: Callable[[Column], Column], bits: Callable[[Column], list[Column]]) -> Column:
        return F.transform(proposed, lambda s: F.struct(F.lit(kind).alias("kind"), known(s).alias("right"), F.array(*bits(s)).alias("bits")))

    found = [judged("secret", proposals(text), known_secret, features)]
    found += [judged(kind, way.proposals(text), way.known, way.features) for kind, way in LOOSE.items()]
    rows = docs.where(text.isNotNull()).select(F.pmod(F.xxhash64("text"), F.lit(2)).alias("half"), F.inline(F.concat(*found)))
    counts = rows.where(F.col("right").isNotNull()).groupBy("kind", "half", "right", "bits").count().collect()
    cells = {kind: [(r["half"], r["right"], tuple(r["bits"]), r["count"]) for r in counts if r["kind"] == kind] for kind in ("secret", *LOOSE)}
    trees = _fit(cells["secret"])
    trees.loose = {kind: _fit(cells[kind] + _assumed(len(way.features(F.col("span"))))) for kind, way in LOOSE.items()}
    for own in trees.loose.values():
        own.threshold = max(own.threshold, 0.0)
    return trees


def _assumed(width: int) -> list[tuple[int, bool, tuple[bool, ...], int]]:
    """Cells that say: a span with all features is right, one that lacks a feature is not."""
    lacking = [tuple(i != j for i in range(width)) for j in range(width)]
    return [(half, bits not in lacking, bits, ASSUMED) for half in (0, 1) for bits in [(True,) * width, *lacking]]


def _fit(cells: list[tuple[int, bool, tuple[bool, ...], int]]) -> SecretTrees:
    """Trees and threshold from counted feature combinations of both halves."""
    if len({half for half, secret, _, _ in cells if secret}) < 2:
        cells = [(half, *c[1:]) for c in cells for half in (0, 1)]
    trees = SecretTrees(_grow([c[1:] for c in cells if c[0] == 0]), math.inf)
    # Lowest threshold above which enough of the other half's spans are secrets.
    right = total = 0
    scored = sorted(((trees.score(bits), secret, n) for half, secret, bits, n in cells if half == 1), reverse=True)
    for i, (score, secret, n) in enumerate(scored):
        right, total = right + n * secret, total + n
        if (i + 1 == len(scored) or scored[i + 1][0] < score) and right >= PRECISION * total:
            trees.threshold = score - 1e-9
    return trees if math.isfinite(trees.threshold) else SecretTrees([], 0.0)


def _grow(cells: list[tuple[bool, tuple[bool, ...], int]]) -> list[tuple[int, int, list[float]]]:
    """Gradient boosting with logistic loss on counted feature combinations."""
    if len({secret for secret, _, _ in cells}) < 2:
        return []
    scores = [0.0] * len(cells)
    width = len(cells[0][1])
    trees = []
    for _ in range(ROUNDS):
        chance = [1 / (1 + math.exp(-s)) for s in scores]
        best = None
        for a in range(width):
            for b in range(a + 1, width):
                pull, bend = [0.0] * 4, [1.0] * 4
                for (secret, bits, n), p in zip(cells, chance):
                    leaf = 2 * bits[a] + bits[b]
                    pull[leaf] += n * (secret - p)
                    bend[leaf] += n * p * (1 - p)
                gain = sum(g * g / h for g, h in zip(pull, bend))
                if best is None or gain > best[0]:
                    best = (gain, a, b, [0.5 * max(-4.0, min(4.0, g / h)) for g, h in zip(pull, bend)])
        _, a, b, leaf = best
        trees.append((a, b, leaf))
        scores = [s + leaf[2 * bits[a] + bits[b]] for s, (_, bits, _) in zip(scores, cells)]
    return trees


def find_personal_data(docs: DataFrame, trees: SecretTrees) -> DataFrame:
    """Spans in every whole text, one row per input row: ``doc_id`` and an array for each kind.

    ``email``, ``ip``, ``card`` and ``phone`` hold what the rules accept; ``secret`` holds what the trees add,
    without spans that touch one of those or lie within a longer secret. ``loose_email``, ``loose_phone`` and
    ``loose_card`` hold other spellings that the trees accept and no rule touches. A NULL text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    secret = F.filter(proposals(text), lambda s: trees.accepts(s))
    none = SecretTrees([], 0.0)

    def accepted(kind: str, way: Loose) -> Column:
        return F.filter(way.proposals(text), lambda s: trees.loose.get(kind, none).accepts(s, way.features)).alias(kind)

    loose = [accepted(kind, way) for kind, way in LOOSE.items()]
    found = docs.select("doc_id", *[c.alias(k) for k, c in base_spans(text).items()], secret.alias("proposed"), *loose)

    def touches(other: Column, span: Column) -> Column:
        return (other["start"] < span["stop"]) & (span["start"] < other["stop"])

    def within(other: Column, span: Column) -> Column:
        inside = (other["start"] <= span["start"]) & (span["stop"] <= other["stop"])
        return inside & (other["stop"] - other["start"] > span["stop"] - span["start"])

    rules = F.concat("email", "ip", "card", "phone")
    secrets = without(without(F.col("proposed"), F.col("proposed"), within), rules, touches)
    added = [without(F.col(kind), rules, touches).alias(kind) for kind in LOOSE]
    return found.select("doc_id", "email", "ip", "card", "phone", F.array_sort(secrets).alias("secret"), *added)


def without(spans: Column, others: Column, clash: Callable[[Column, Column], Column]) -> Column:
    """Those of ``spans`` that no overlapping span of ``others`` clashes with.

    Runs of neighbours first pick the others near them, so that not every pair is looked at.
    """

    def clear(run: Column, others: Column) -> Column:
        first, last = F.array_min(F.transform(run, lambda s: s["start"])), F.array_max(F.transform(run, lambda s: s["stop"]))
        near = let(F.struct(first.alias("start"), last.alias("stop")), lambda r: F.filter(others, lambda o: (o["start"] < r["stop"]) & (r["start"] < o["stop"])))
        return let(near, lambda near: F.filter(run, lambda s: ~F.exists(near, lambda o: clash(o, s))))

    def by_runs(both: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(both["spans"]), F.lit(RUN)), lambda first: F.slice(both["spans"], first, F.lit(RUN)))
        some = (F.size(both["spans"]) > 0) & (F.size(both["others"]) > 0)
        return F.when(some, F.flatten(F.transform(runs, lambda run: clear(run, both["others"])))).otherwise(both["spans"])

    return let(F.struct(spans.alias("spans"), others.alias("others")), by_runs)


def span_list(*kinds: str) -> Column:
    """``kind:start:end`` of all spans of ``kinds``, joined by commas."""

    def each(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["stop"].cast("string")))

    return F.array_join(F.concat(*[each(k) for k in kinds]), ",")
