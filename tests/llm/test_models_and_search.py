"""Classifiers on held-out rows, searches and groups against brute force.

All texts and vectors below are made up for the tests or come from the sample tables.
"""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import near_copies as near
from paddock.llm.components import connected_components
from paddock.llm.languages import UNKNOWN, identify_languages, train_languages
from paddock.llm.mixing import mix_to_targets, repeat_to_targets
from paddock.llm.queries import document_languages, document_quality
from paddock.llm.line_quality import drop_low_quality, score_quality, train_field
from paddock.llm import top_products as top_products_module
from paddock.llm.samples import sample_of_each
from paddock.llm.top_products import top_products
from paddock.sources.tables import read_table


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(None, None), (1, ""), (2, "12 34 !?"), (2, "12 34 !?"), (3, "the " * 50_000)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_quality_of_held_out_documents(spark, tables):
    found = document_quality(spark, tables).where("held_out").join(read_table(spark, tables, "labels"), "doc_id")
    right = found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_of_odd_rows(spark, tables, odd):
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    field = train_field(docs, labels)
    assert all(0 <= r.score <= 1 for r in score_quality(odd, field).collect())
    assert score_quality(odd.limit(0), field).count() == 0
    untrained = train_field(docs, labels.limit(0))
    assert {r.score for r in score_quality(odd, untrained).collect()} == {0.5}
    assert drop_low_quality(odd, untrained).count() == odd.count()


def test_languages_of_held_out_documents(spark, tables):
    found = document_languages(spark, tables).where("held_out").join(read_table(spark, tables, "documents"), "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_samples_hold_rare_labels(spark):
    rows = [(i, f"text {i}", "common" if i % 400 else "rare") for i in range(4000)] + [(9000, None, "rare"), (9001, "x", None)]
    sample = sample_of_each(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "lang", 100)
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    assert sizes["rare"] == 10 and 60 < sizes["common"] < 140


def test_languages_of_mixed_and_odd_texts(spark, tables, odd):
    docs = read_table(spark, tables, "documents")
    model = train_languages(docs)
    parts = {r["lang"]: r["text"] for r in docs.where("n_chars > 3000 and lang in ('en', 'de')").limit(200).collect()}
    both = model.mixture(parts["en"][:3000] + " " + parts["de"][:3000])
    assert min(both.get("en", 0), both.get("de", 0)) > 0.3
    assert [r.lang_pred for r in identify_languages(odd, model).orderBy("doc_id").collect()] == [UNKNOWN] * 4 + ["en"]
    assert identify_languages(odd.limit(0), model).count() == 0
    assert not model.mixture("½ ² 12") and model.mixture("½ the")


def test_signature_estimates_weighted_similarity():
    rng = np.random.default_rng(1)
    off = []
    for _ in range(150):
        items = rng.integers(0, 2**63, rng.integers(2, 60)).astype(np.uint64)
        a = rng.integers(0, 9, len(items))
        b = np.maximum(a + rng.integers(-2, 3, len(items)), 0)
        a[0] = b[0] = 1
        s = near.signatures([(items[a > 0], a[a > 0]), (items[b > 0], b[b > 0])])
        off.append((s[0] == s[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(off)) < 0.015


@pytest.mark.parametrize(("small_bucket", "block"), [(40, 8_000_000), (1, 2_000)])
def test_near_copies_equal_brute_force(spark, monkeypatch, small_bucket, block):
    monkeypatch.setattr(near, "SMALL_BUCKET", small_bucket)
    monkeypatch.setattr(near, "BLOCK_BYTES", block)
    random.seed(11)
    words = [f"w{i}" for i in range(3000)]
    texts = [None, "", "!!", "one two", "One, two!"]
    for _ in range(25):
        base = random.choices(words, k=random.randint(30, 300))
        texts.append(" ".join(base))
        for _ in range(random.randint(0, 6)):
            copy = list(base)
            for _ in range(random.randint(0, 6)):
                copy[random.randrange(len(copy))] = random.choice(words)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    bags = []
    for t in texts:
        w = re.findall(r"\w+", (t or "").lower())
        seen: dict = {}
        bag = set()
        for i in range(max(1, len(w) - 4)):
            s = tuple(w[i : i + 5])
            seen[s] = seen.get(s, 0) + 1
            bag.add((s, seen[s]))
        bags.append(bag)
    group = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if len(a & b) >= 0.8 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: r.group_id for r in near.near_copy_groups(docs).collect()}
    assert got == dict(enumerate(group))
    kept = near.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group)
    assert near.near_copy_groups(docs.limit(0)).count() == 0


def test_near_copies_of_repeated_and_null_keys_leave_one_row(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (2, "g h i j k l"), (2, "g h i j k l"), (2, "m n o p q r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.text[0] for r in near.drop_near_copies(docs).collect()) == ["a", "g", "m"]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


@pytest.mark.parametrize("block", [top_products_module.QUERY_BLOCK, 4])
def test_top_products_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(top_products_module, "QUERY_BLOCK", block)
    rng = np.random.default_rng(2)
    v = rng.normal(size=(300, 40)) * rng.gamma(1, 1, (300, 1))
    v[50:90] = v[50]
    rows = [(i, x.tolist(), "x") for i, x in enumerate(v)]
    rows += [(900, None, ""), (920, [float("nan")] * 40, ""), (None, [1.0] * 40, ""), (940, [None] * 40, ""), (960, [1.0], "")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    got: dict = {}
    for r in top_products(vectors, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(64 * v)
    for q in range(0, 300, 20):
        score = whole @ whole[q]
        want = sorted((-s, i) for i, s in enumerate(score) if i != q)[:7]
        assert got.pop(q) == [(i, -s) for s, i in want]
    assert not got
    assert top_products(vectors.limit(0), F.lit(True)).count() == 0


def test_mixing_reaches_targets(spark):
    random.seed(13)
    kinds = {"sea": ["boat", "wave", "fish", "salt"], "hill": ["rock", "goat", "path", "snow"]}
    rows = []
    for i in range(600):
        kind = "sea" if i % 4 else "hill"
        rows.append((i, " ".join(random.choices(kinds[kind] + ["and", "the"], k=random.randint(5, 40))), kind))
    docs = spark.createDataFrame(rows + [(1000, None, None), (1001, "", None)], "doc_id long, text string, rate string")
    labels = spark.createDataFrame([(i, k) for i, _, k in rows[:300]], "doc_id long, domain string")
    rates = mix_to_targets(docs, labels, {"sea": 1, "hill": 1})
    total = rates.agg(F.sum("n_tokens")).first()[0]
    for kind in kinds:
        share = rates.agg(F.sum(F.col("rate") * F.col("n_tokens") * F.col("domains")[kind])).first()[0] / total
        assert share == pytest.approx(0.5, abs=1e-3)
    assert rates.agg(F.min("rate")).first()[0] >= 0
    mixed = repeat_to_targets(docs, labels, {"sea": 1, "hill": 1})
    assert mixed.columns == docs.columns
    tokens = mixed.groupBy("rate").agg(F.sum(F.size(F.split("text", " ")))).collect()
    found = {r[0]: r[1] for r in tokens}
    assert found["sea"] == pytest.approx(found["hill"], rel=0.15)
    assert {r.rate for r in mix_to_targets(docs, labels.limit(0), {"sea": 1}).collect()} == {1.0}
    assert mix_to_targets(docs.limit(0), labels, {"sea": 1}).count() == 0


@pytest.mark.parametrize("targets", [{"sea": 0.05, "hill": 0.05, "town": 0.9}, {"sea": 0.49, "hill": 0.02, "town": 0.49}])
def test_mixing_of_three_domains_reaches_targets_with_rates_at_zero(spark, targets):
    random.seed(19)
    kinds = {"sea": ["boat", "wave", "fish"], "hill": ["rock", "goat", "path"], "town": ["road", "shop", "lamp"]}
    rows = []
    for i in range(900):
        kind = ("sea", "sea", "sea", "hill", "town")[i % 5]
        other = random.choice(list(kinds))
        rows.append((i, " ".join(random.choices(kinds[kind], k=9) + random.choices(kinds[other] + ["and"], k=random.randint(1, 9))), kind))
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    rates = mix_to_targets(docs, docs.where("doc_id < 500").select("doc_id", "domain"), targets)
    shares = rates.agg(*[F.sum(F.col("rate") * F.col("n_tokens") * F.col("domains")[k]) / F.sum("n_tokens") for k in kinds]).first()
    assert list(shares) == pytest.approx([targets[k] / sum(targets.values()) for k in kinds], abs=2e-3)
    assert rates.agg(F.min("rate")).first()[0] >= 0


def test_mixing_knows_a_rare_domain_in_each_language(spark):
    random.seed(17)
    rows = []
    for i in range(1200):
        lang = "b" if i % 10 == 0 else "a"
        rude = i // 10 % 8 == 0
        words = random.sample([f"{lang}{j}" for j in range(10)], k=8) + [f"rude-{lang}{j}" for j in range(5 * rude)]
        rows.append((i, " ".join(words), "toxic" if rude else "clean", lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string, lang string")
    labels = docs.where("doc_id < 800").select("doc_id", F.col("kind").alias("domain"))
    rates = mix_to_targets(docs, labels, {"clean": 0.97, "toxic": 0.03}).join(docs, "doc_id")
    found = rates.where("kind = 'toxic' and doc_id >= 800 and lang = 'b'").select(F.col("domains")["toxic"]).collect()
    assert len(found) == 5
    assert all(r[0] > 0.5 for r in found)
