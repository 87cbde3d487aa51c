"""Merkle manifest, fingerprint groups and token alignment against brute force.

All texts below are made up for the tests.
"""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm import simhash
from paddock.llm.alignment import align_tokens, count_links
from paddock.llm.merkle import merkle_manifest
from paddock.llm.queries import tokenizer_path

ODD = [
    None, "", " ", "a", "one two", "Same text here again", "Same TEXT here again", "<|endoftext|> <s>x</s> <0x41>", "▁ under ▁",
    "é́ \x1c\x1f\x85 ​漢字🙂½²\x00", "two  spaces \n and\n\nlines ", "word " * 5000, "don't I'LL", "ﬁ ﬀ １２ ａ",
]


def mixed_texts(n):
    random.seed(11)
    alphabet = "aAbB zéÉ'sS  \t\n\x1c\x85　Σςİ1²½漢🙂!?.-_<|>́▁"
    return ["".join(random.choices(alphabet, k=random.randint(1, 60))) for _ in range(n)]


def near_texts(n):
    """Texts of common words, some of them with one word changed."""
    random.seed(12)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(n):
        if texts and random.random() < 0.6:
            text = random.choice(texts).split()
            text[random.randrange(len(text))] = random.choice(words)
        else:
            text = random.choices(words, k=random.choice([3, 40, 200]))
        texts.append(" ".join(text))
    return texts


def hexsha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root of ``nodes`` and the siblings of each, level by level."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, members = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for i in range(len(run)):
                for leaf in groups[at + i]:
                    proofs[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
            above.append(hexsha("".join(run)))
            members.append([leaf for g in groups[at : at + 16] for leaf in g])
        nodes, groups = above, members
    return nodes[0], proofs


def test_manifest_equals_a_plain_merkle_tree(spark):
    random.seed(1)
    rows = [(i, f"Text {i}", "en", "big", 6) for i in range(4700)]
    rows += [(2**60 + i, t, None, f"s{i % 40}", None) for i, t in enumerate(ODD * 5)]
    rows += [(None, "null key", "en", "big", 1), (5, "twice", "en", None, 1), (5, "twice", "en", None, 1), (7, "Alone", "é", "", 1)]
    random.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumn("tree", F.lit(1))

    def leaf(row):
        i, text, lang, source, n = row
        return hexsha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)))

    sources = defaultdict(list)
    for row in rows:
        sources[row[3]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    subroots, within = [], {}
    for name in names:
        leaves = sorted(sources[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        subroot, proofs = tree([leaf(r) for r in leaves])
        subroots.append(subroot)
        within[name] = (leaves, proofs)
    root, above = tree(subroots)
    want = Counter()
    for name, subroot, higher in zip(names, subroots, above):
        for row, proof in zip(*within[name]):
            steps = proof + higher
            node = leaf(row)
            if row[0] is not None and row[0] % 3 == 0 and row[1]:
                node = leaf((row[0], row[1].encode().lower().decode(), *row[2:]))
            for left, right in steps:
                node = hexsha(left + node + right)
            want[row[0], leaf(row), subroot, root, hexsha("".join(a + b for a, b in steps)), node, node == root] += 1
    got = merkle_manifest(docs, tampered=F.col("doc_id") % 3 == 0)
    assert Counter(tuple(r) for r in got.collect()) == want
    assert any(not key[-1] for key in want)
    assert merkle_manifest(docs.limit(0), F.lit(True)).count() == 0
    one = merkle_manifest(docs.where("text = 'Alone'"), F.lit(False)).first()
    assert one.leaf == one.root == one.subroot and one.proof_sha256 == hexsha("")


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tree_size", [simhash.TREE, 3])
def test_fingerprint_groups_equal_brute_force(spark, monkeypatch, tree_size):
    monkeypatch.setattr(simhash, "TREE", tree_size)
    texts = ODD + near_texts(400)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, "a", "x")], "doc_id long, text string, fingerprint string")
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    want = {(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    got = [tuple(r) for r in simhash.fingerprint_groups(docs).collect()]
    assert set(got) == want and len(got) == len(texts) + 1
    assert len(set(group)) < len(set(prints))
    assert simhash.fingerprint_groups(docs.limit(0)).count() == 0


def test_trees_find_all_close_values():
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 2**63, 4, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (1500, 4)).astype(np.uint64)
    values = np.unique(np.bitwise_xor.reduce(flips[:, :3], axis=1) ^ centre[rng.integers(0, 4, 1500)])
    number = np.sort(rng.integers(0, 3, len(values)))
    found = {(q, v) for a, b in simhash.Forest(number, values).search(number, values) for q, v in zip(a.tolist(), b.tolist())}
    near = (np.bitwise_count(values[:, None] ^ values) <= 3) & (number[:, None] == number)
    assert found == set(zip(*(x.tolist() for x in np.nonzero(near))))


def test_alignment_equals_brute_force(spark):
    texts = ODD + mixed_texts(300) + near_texts(20)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, "a", "x")], "doc_id long, text string, pairs string")
    a_path, b_path = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    a_side, b_side = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a_side.encode_special_tokens = True
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in own]
    byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}

    def ranges(tokens):
        ends = np.cumsum([len(t) for t in tokens]).tolist()
        return list(zip([0, *ends], ends))

    rows, pair_docs = [], Counter()
    for i, text in [*enumerate(texts), (3, "a")]:
        a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in a_side.id_to_token(t)) for t in a]
        b_bytes = [bytes([int(b_side.id_to_piece(t)[3:5], 16)]) if b_side.is_byte(t) else b_side.id_to_piece(t).replace("▁", " ").encode() for t in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        a_at, b_at = ranges(a_bytes), ranges(b_bytes)
        links = [(x, y) for x, (s, e) in zip(a, a_at) for y, (u, v) in zip(b, b_at) if s < v and u < e] if len(a) < 3000 else None
        if links is None:
            continue
        groups, start = [], 0
        for cut in sorted({e for _, e in a_at} & {e for _, e in b_at}):
            groups.append("|".join(",".join(str(t) for t, (s, e) in zip(ids, at) if start <= s and e <= cut) for ids, at in ((a, a_at), (b, b_at))))
            start = cut
        rows.append((i, len(a), len(b), len(groups), len(links), ";".join(groups), links))
        pair_docs.update(set(links))
    highest = defaultdict(int)
    for (x, _), n in pair_docs.items():
        highest[x] = max(highest[x], n)
    want = Counter(
        (*row, sum(pair_docs[p] == highest[p[0]] for p in links), sum(pair_docs[p] for p in links)) for *row, links in rows
    )
    left = docs.where(F.length("text").isNull() | (F.length("text") < 20_000))
    got = count_links(align_tokens(left, a_path, b_path))
    assert Counter(tuple(r) for r in got.collect()) == want
    assert sum(1 for key in want if key[1]) > 100
    assert count_links(align_tokens(docs.limit(0), a_path, b_path)).count() == 0


def test_a_very_long_text_is_aligned_whole(spark):
    docs = spark.createDataFrame([(1, "word " * 200_000)], "doc_id long, text string")
    row = align_tokens(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")).first()
    assert row.n_a >= 200_000 and row.groups.count(";") == row.n_groups - 1
