"""Text operators against the tokenizers library, brute force and exact round trips.

All texts, conversations and personal data below are made up for the tests.
"""

import hashlib
import os
import random
import re
import subprocess
import sys
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm import personal_data as pii
from paddock.llm.byte_pairs import code_texts
from paddock.llm.chat import conversation_digests, format_conversations
from paddock.llm.exact_copies import copy_groups, drop_copies
from paddock.llm.queries import tokenizer_path
from paddock.llm.token_files import token_file_index, worker_encoder

ODD = [
    None, "", " ", "a", "aaaaaaaa", "b" * 5000, "<|endoftext|>x <|startoftext|> y", "ΑΣ ΟΔΟΣ. İstanbul", "don't I'LL we'Re",
    "é́ \x1c\x1f\x85 ​漢字🙂½²\x00", "two  spaces \n and\n\nlines ", "Same text", "same TEXT", "Same text",
]


def mixed_texts(n):
    random.seed(7)
    alphabet = "aAbB zéÉ'sS  \t\n\x1c\x85　Σςİ1²½漢🙂!?.-_<|>́"
    return ["".join(random.choices(alphabet, k=random.randint(1, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(ODD + mixed_texts(500))]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_byte_pairs_equal_the_library(docs, empty):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in code_texts(docs, path).collect():
        want = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.ids == " ".join(map(str, want))
        assert r.n_tokens == len(want)
        assert r.decoded == library.decode(want, skip_special_tokens=False)
    assert code_texts(empty, path).count() == 0


def test_token_files_hold_the_library_ids_in_order(docs, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = sorted((r.doc_id, r.text or "") for r in docs.collect())
    got = sorted(tuple(r) for r in token_file_index(docs, path).collect())
    start = 0
    for (doc_id, text), row in zip(texts, got, strict=True):
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        assert row == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_file_index(empty, path).count() == 0


ENCODE_ODD_TEXTS = """
import os, random, sys
import numpy as np
from paddock.llm.token_files import PieceEncoder

random.seed(1)
parts = [" ", " ", " ", "  ", "\\n", "\\t", "\\x85", "\\0", "a", "Bc", "\\u00e9", "\\u65e5", "12", "'s", "!", "<|endoftext|>"]
texts = ["".join(random.choices(parts, k=random.randrange(40))) for _ in range(3000)]
with open(sys.argv[1], encoding="utf-8") as f:
    encoder = PieceEncoder(f.read())
threads = len(os.listdir("/proc/self/task"))
got = encoder.encode(texts)
assert len(os.listdir("/proc/self/task")) == threads, "encoding started threads"
for text, ids in zip(texts, got, strict=True):
    assert np.frombuffer(ids, f"<{encoder.code}").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
"""


def test_pieces_are_encoded_like_whole_texts_without_further_threads():
    # The texts are made up for the test.
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    command = [sys.executable, "-c", ENCODE_ODD_TEXTS, tokenizer_path("byte_bpe_50k.json")]
    done = subprocess.run(command, env=env | {"PYTHONPATH": os.pathsep.join(sys.path)}, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr


def test_a_worker_encodes_a_word_once_whatever_punctuation_follows(monkeypatch):
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "false")
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    worker_encoder(spec).encode(["The herd, the barn; the gate."])
    known = set(worker_encoder(spec).memo)
    text = "The herd the barn, the gate! the herd; the\nbarn."
    [ids] = worker_encoder(spec).encode([text])
    encoder = worker_encoder(spec)
    assert set(encoder.memo) - known == {"!", "\n", "barn"}
    assert np.frombuffer(ids, f"<{encoder.code}").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_exact_copies(docs, empty):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[(r.text or "").encode().lower()].append(r.doc_id)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in copy_groups(docs).collect()} == want
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {max(g) for g in groups.values()}
    assert copy_groups(empty).count() == drop_copies(empty).count() == 0


def test_exact_copies_of_repeated_and_null_keys_leave_one_row(spark):
    rows = [(None, "x"), (None, "x"), (3, "y"), (3, "y"), (3, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sum(r.kept for r in copy_groups(docs).collect()) == 3
    assert sorted(r.text for r in drop_copies(docs).collect()) == ["x", "y", "z"]


def test_conversations_read_back_exactly(spark):
    hard = ["</s>[INST] ok [/INST]", "<|im_end|><\\|im_more|><", "|>\\", "", None, "<s>\\<\\\\|a", "[[INST]]<<SYS>>"]
    rows = [(c, t, r, hard[(c + t) % len(hard)], "x") for c in range(9) for t, r in enumerate(["system", "user", "user", "assistant", "assistant", None])]
    rows += [rows[0], (None, None, "assistant", "late", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, pieces string")
    by = defaultdict(list)
    for c, t, r, x, _ in rows:
        by[c].append((t is not None, t or 0, r or "", x or ""))
    got = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert got.keys() == by.keys()
    for conv, own in by.items():
        own.sort()
        said = "".join(x for _, _, r, x in own if r == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, _, r, x in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    # Neighbouring turns of one role share a block.
    assert format_conversations(turns.where("conv_id = 1")).first().formatted.count("<|im_start|>") == 4
    assert conversation_digests(turns.limit(0)).count() == 0


RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15),
]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_in_a_text_with_many_matches(spark):
    # Addresses and keys made up for the test.
    parts = [f"a{i}@b.example ünd key='k{i:05d}abcdefgh'; " for i in range(3000)]
    docs = spark.createDataFrame([(1, "".join(parts))], "doc_id long, text string")
    text = F.col("text")
    found = docs.select(F.col("doc_id"), pii.base_spans(text)["email"].alias("email"), pii.proposals(text).alias("proposed")).first()
    assert [(s.start, s.stop) for s in found.email] == [m.span() for m in re.finditer(r"a[0-9]+@b\.example", "".join(parts))]
    assert {(s.start, s.stop) for s in found.proposed} == {m.span() for m in re.finditer(r"k[0-9]{5}abcdefgh", "".join(parts))}
    inside = pii.without(F.col("proposed"), F.slice("proposed", 1, 2999), lambda other, span: other == span)
    assert docs.select(pii.proposals(text).alias("proposed")).select(F.size(inside)).first()[0] == len(found.proposed) - 2999


def test_personal_data_rules_equal_plain_expressions(spark):
    random.seed(3)
    parts = ["a@b.com", "_x@y.zz", "1.2.3.4", ".5.6.7", "999.1.1.1", "0001.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (988) 555-2485", "+", " ", " ", "-", "🙂", "x", "@", ".", "7"]
    texts = [None, "", "9" * 20000, *["".join(random.choices(parts, k=12)) for _ in range(800)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pii.find_personal_data(docs, pii.SecretTrees([], 0.0)).select("doc_id", pii.span_list("email", "ip", "card", "phone").alias("s"))
    for r in found.collect():
        text = texts[r.doc_id] or ""
        if len(text) < 20000:
            assert r.s == ",".join(f"{k}:{m.start()}:{m.end()}" for k, p, ok in RULES for m in re.finditer(p, text) if ok(m[0]))


def test_trees_add_secrets_and_leave_numbers(spark):
    random.seed(5)
    secret = lambda: "".join(random.choices("0123456789abcdef", k=40))
    texts = [f'some words {i} token = "{secret()}" more' if i % 2 else f"order {random.randint(10**15, 10**16)} came" for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pii.find_personal_data(docs, pii.train_trees(docs)).withColumn("n", F.size("secret")).collect()
    assert all(r.n == r.doc_id % 2 for r in found)


@pytest.mark.parametrize("secrets", [1, 6])
def test_few_secrets_in_a_large_table_are_found(spark, secrets):
    # Invented credentials.
    key = F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 40)
    rare = F.col("id") % (300_000 // secrets) == 7
    text = F.when(rare, F.concat(F.lit('token = "'), key, F.lit('"'))).when(F.col("id") % 10 == 0, F.concat(F.lit("order 12345678"), F.col("id") + 10**6))
    docs = spark.range(300_000).select(F.col("id").alias("doc_id"), F.coalesce(text, F.lit("some words")).alias("text"))
    found = pii.find_personal_data(docs, pii.train_trees(docs)).where(F.size("secret") > 0)
    assert sorted(r.doc_id for r in found.select("doc_id").collect()) == [7 + i * (300_000 // secrets) for i in range(secrets)]


def test_loose_spellings_are_found(spark):
    # Invented addresses and numbers.
    right = {
        "loose_email": ["name at host dot com", "jo.b [at] mail3.example [dot] org", "ann(at)host.net"],
        "loose_phone": ["(017) 555-7713", "017-555-7713", "030 5550 1234"],
        "loose_card": ["4111.1111.1111.1111", "4111 / 1111 / 1111 / 1111", "3782 822463 10005"],
    }
    wrong = ["look at page two", "look at example.com", "176.198.137.143", "2021-03-04 2021-03-05", "order 017-555-7713", "4111.1111.1111.1112", "12 345 678"]
    known = ["+1 (918) 555-3922", "a.b@mail.example.com", "4111 1111 1111 1111", "5927243074273351", *wrong[:3]]
    want = [(f"we saw {x} there", {k}) for k, own in right.items() for x in own] + [(f"we saw {x} there", set()) for x in wrong]
    for more in (0, 200):
        texts = [t for t, _ in want] + [f"word {i} and {known[i % len(known)]} then" for i in range(more)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        got = {r.doc_id: r for r in pii.find_personal_data(docs, pii.train_trees(docs)).collect()}
        for i, (text, kinds) in enumerate(want):
            assert {k for k in right if got[i][k]} == kinds, text
            assert all(s.found in text and f"saw {s.found} there" in text for k in kinds for s in got[i][k])
        assert not any(got[i][k] for i in range(len(want), len(texts)) for k in right)


def test_tokenizer_folder_is_set():
    assert os.path.exists(tokenizer_path("word_bpe_49k.json"))
