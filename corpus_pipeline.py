"""From raw documents to training tokens: quality, near-duplicates, benchmark leaks, privacy, tokens.

Every stage takes the documents that the one before kept, and is written before the next reads it,
so a lost executor costs at most a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.llm import benchmark_templates, byte_pairs, near_duplicates, pseudonyms, quality_rules
from loomstar.session import cut_lineage, scratch_path
from loomstar.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base limits or a rule learned from the labels table."""
    labelled = quality_rules.labelled_statistics(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.keep_good_documents(docs, quality_rules.learn_rules(labelled))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question, also with other numbers, names or units."""
    return benchmark_templates.without_questions(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms under the key in PSEUDONYM_KEY, and update n_chars."""
    hidden = pseudonyms.pseudonymize_documents(docs, os.environ.get("PSEUDONYM_KEY", pseudonyms.EXAMPLE_KEY))
    return hidden.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else hidden


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, n_tokens and token_ids of the final texts, and a digest of the bytes they decode to.

    A null text has no tokens. The digest equals that of the text if the ids stand for all of it.
    """
    vocabulary = byte_pairs.share_vocabulary(spark)
    # Written between, so that a task has one Python process at a time, not one for each direction.
    encoded = cut_lineage(byte_pairs.encode_documents(docs.select("doc_id", "text"), vocabulary).drop("text"))
    decoded = byte_pairs.decode_documents(encoded, vocabulary)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet under the shared scratch folder."""
    folder = scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
