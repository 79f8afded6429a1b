"""Corpus-preparation jobs over stored tables; each takes (spark, tables_dir)."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    bpe,
    exact_copies,
    hard_negatives,
    jaccard_join,
    language_id,
    line_quality,
    merkle_manifest,
    nearest_vectors,
    passage_quality,
    personal_data,
    repeated_text,
    source_mix,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the source mix takes."""
    return source_mix.document_mix(_table(spark, tables_dir, "documents"))


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again.

    ``tokenizer`` is a byte-level BPE file; by default ``byte_bpe_50k.json`` in
    the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.token_digests(_table(spark, tables_dir, "documents"), bpe.Vocabulary(path))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether line-first cleaning keeps it."""
    return line_quality.clean_lines(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop(
        "text", "clean_text"
    )


def link_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by near-equal sets of five-word shingles."""
    return jaccard_join.link_similar(_table(spark, tables_dir, "documents"))


def strip_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left."""
    return repeated_text.remove_repeats(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def _held_out(folds: int, fold: int) -> Column:
    """Every ``folds``-th document by a checksum of its id, kept out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is kept out of training."""
    return language_id.identify_language(_table(spark, tables_dir, "documents"), _held_out(4, 2))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is kept out of training."""
    return passage_quality.score_quality(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), _held_out(5, 0)
    )


def list_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, places and a digest."""
    return personal_data.count_personal_data(_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def mark_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of all documents with equal text."""
    return exact_copies.mark_copies(_table(spark, tables_dir, "documents"))


def audit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Merkle manifest of all documents, and whether it notices a text that was altered.

    One document in five, by a checksum of its id, claims its text in lower case.
    """
    docs = _table(spark, tables_dir, "documents")
    altered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    chosen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return merkle_manifest.build_manifest(docs, F.when(chosen, altered).otherwise(F.col("text")))


def mine_embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; one row in seven counts with the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, label)
