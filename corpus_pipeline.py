"""Turns raw documents into a cleaned, mixed and encoded training corpus.

``run`` applies the stages in order. Every stage gets what the one before it kept, written to the
cluster's shared folder, and all but the last return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.byte_pairs import code_texts
from paddock.llm.exact_copies import drop_copies
from paddock.llm.line_quality import drop_low_quality, train_field
from paddock.llm.mixing import repeat_to_targets
from paddock.llm.near_copies import drop_near_copies
from paddock.llm.queries import DOMAIN_TARGETS, document_domains, tokenizer_path
from paddock.llm.storage import stored
from paddock.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality."""
    return drop_low_quality(docs, train_field(docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents until domains have their target shares."""
    return repeat_to_targets(docs, document_domains(spark, sf_dir), DOMAIN_TARGETS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the document's other columns dropped; a text without tokens has none."""
    coded = code_texts(docs, tokenizer_path("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.filter(F.split("ids", " "), lambda i: i != "").cast("array<int>").alias("ids"))


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_one_of_equal),
    ("near copies", keep_one_of_similar),
    ("mixing", mix_domains),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
