"""Corpus jobs: each reads its tables from a folder and applies one operator to all rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (byte_bpe, corpus_lm, language_id, quality_rules, secret_scan, sequence_packing,
                        shingle_join, suffix_dedup, topk_search, url_filter, warc)
from quarry.session import fresh_run_dir


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def corpus_scores(spark: SparkSession, source: str) -> DataFrame:
    """How much more each document reads like good text than like the corpus."""
    return corpus_lm.cross_entropy_difference(table(spark, source, "documents"), table(spark, source, "labels"))


def secrets(spark: SparkSession, source: str) -> DataFrame:
    """Secrets in every document: counts by format and all spans."""
    return secret_scan.secret_report(table(spark, source, "documents"))


def vocabulary_path() -> str:
    """The 50k byte-level vocabulary in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_round_trip(spark: SparkSession, source: str, ranks_path: str | None = None) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as checksums.

    ``ranks_path`` defaults to ``vocabulary_path()``.
    """
    return byte_bpe.round_trip(table(spark, source, "documents"), ranks_path or vocabulary_path())


def languages(spark: SparkSession, source: str) -> DataFrame:
    """Language of every document. A fifth of the documents, by checksum of the id, is held out of training."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    docs = table(spark, source, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.train_language_model(docs.where("not held_out"))
    return language_id.identify_languages(docs.drop("lang"), model)


def quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return quality_rules.quality_verdicts(table(spark, source, "documents"), table(spark, source, "labels"))


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the trust of its host."""
    return url_filter.judge_urls(table(spark, source, "pages"))


def training_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Every document's place in the training sequences."""
    return sequence_packing.pack_documents(table(spark, source, "documents"), vocabulary_path())


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The twenty highest inner products of every twentieth vector with all others."""
    return topk_search.top_inner_products(table(spark, source, "embeddings"), F.col("id") % 20 == 0, k=20)


def near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return shingle_join.similar_components(table(spark, source, "documents"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """What each document keeps once passages that occurred before are removed."""
    return suffix_dedup.repeat_report(table(spark, source, "documents"))


def page_archives(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages to WARC archives and list what the archives hold, read back record by record."""
    folder = fresh_run_dir(spark, "archives")
    warc.write_archives(table(spark, source, "pages"), folder)
    return warc.page_records(warc.read_archives(spark, folder))
