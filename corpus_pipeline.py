"""Prepare a document table for training: identify languages, drop near copies, cut repeated
passages, mask secrets, and pack what is left into training sequences.

Each stage is a function of (spark, docs, source) and returns a DataFrame. All but the last
return the columns of ``docs``. ``run`` writes every stage's result as Parquet under the
shared checkpoint folder and feeds it to the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import language_id, secret_scan, sequence_packing, shingle_join, suffix_dedup
from quarry.llm.jobs import vocabulary_path
from quarry.session import fresh_run_dir


def recount(docs: DataFrame) -> DataFrame:
    """Bring n_chars in line with the changed text, where the table has that column."""
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), "n_chars"))


def known_languages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents whose language is recognised; texts without letters go."""
    return language_id.keep_identified(docs, language_id.train_language_model(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Of each group of near copies, which share four fifths of their five-word shingles, the document with the smallest id."""
    return shingle_join.keep_one_of_each(docs, words=5, similarity=0.8)


def new_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents without the passages that an earlier one holds."""
    return recount(suffix_dedup.remove_repeats(docs))


def masked_secrets(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents with keys, tokens and passwords masked."""
    return recount(secret_scan.redact_secrets(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return sequence_packing.pack_documents(docs, vocabulary_path())


STAGES = [
    ("language ID", known_languages),
    ("near copies", distinct_documents),
    ("repeated passages", new_passages),
    ("secrets", masked_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to ``documents`` in the folder ``source``; returns the packing."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    folder = fresh_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
