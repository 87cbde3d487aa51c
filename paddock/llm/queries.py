"""The operators of this package applied to a folder of tables.

Each function takes a session and the folder that holds ``<table>.parquet`` and returns one row
for every document, conversation or result, over whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.alignment import align_tokens, count_links
from paddock.llm.byte_pairs import code_texts
from paddock.llm.exact_copies import copy_groups
from paddock.llm.languages import identify_languages, train_languages
from paddock.llm.line_quality import score_quality, train_field
from paddock.llm.merkle import merkle_manifest
from paddock.llm.mixing import mix_to_targets
from paddock.llm.near_copies import near_copy_groups
from paddock.llm.personal_data import LOOSE, find_personal_data, span_list, train_trees
from paddock.llm.samples import fold
from paddock.llm.simhash import fingerprint_groups
from paddock.llm.token_files import token_file_index
from paddock.llm.top_products import top_products
from paddock.sources.tables import read_table

# Share of all tokens that each domain of the labelled table shall have.
DOMAIN_TARGETS = {"clean": 0.97, "toxic": 0.03}


def tokenizer_path(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_domains(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id`` and ``domain`` of the labelled documents: toxic, clean, or NULL for poor text of neither."""
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean")
    return read_table(spark, tables, "labels").select("doc_id", kind.alias("domain"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of the byte-pair ids of every document and of the text they decode to."""
    coded = code_texts(read_table(spark, tables, "documents"), tokenizer_path("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Main language of every document and the proportions of all that it holds.

    One of four folds of the documents is held out of training, to measure accuracy on.
    """
    docs = read_table(spark, tables, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = identify_languages(docs, train_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def document_rates(spark: SparkSession, tables: str) -> DataFrame:
    """How often each document shall occur, so that domains reach their target shares."""
    return mix_to_targets(read_table(spark, tables, "documents"), document_domains(spark, tables), DOMAIN_TARGETS)


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Group of near copies of every document and which one of the group stays."""
    return near_copy_groups(read_table(spark, tables, "documents"))


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus of token files, read back from them."""
    return token_file_index(read_table(spark, tables, "documents"), tokenizer_path("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    return top_products(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; one of three folds is held out of training."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    scored = score_quality(docs, train_field(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data and secrets in every document: counts and places."""
    docs = read_table(spark, tables, "documents")
    rules = ("email", "ip", "card", "phone")
    return find_personal_data(docs, train_trees(docs)).select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in rules],
        F.sha2(span_list(*rules), 256).alias("base_sha256"),
        span_list(*rules, "secret", *LOOSE).alias("spans"),
    )


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Group of equal texts of every document and which one stays."""
    return copy_groups(read_table(spark, tables, "documents"))


def close_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and the smallest id that links between close fingerprints lead to."""
    return fingerprint_groups(read_table(spark, tables, "documents"))


def dataset_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Merkle leaf, roots and proof of every document; one in five is checked after a change to its text."""
    docs = read_table(spark, tables, "documents")
    return merkle_manifest(docs, tampered=fold(F.col("doc_id"), 5) == 0)


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how common those meetings are."""
    docs = read_table(spark, tables, "documents")
    aligned = align_tokens(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
