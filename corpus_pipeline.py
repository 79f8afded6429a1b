"""From raw documents to training tokens, in five stages.

Each stage reads what the one before it kept, as Parquet, and writes its result
for the next one, so a stopped run loses one stage at most.  The first stage
gives every row a key of its own, ``corpus_row_id``, because document ids may be
missing or repeated; the last stage drops it.

Null and empty texts fail the quality rules, and an empty table stays empty.  Further
columns of ``documents`` pass through all stages but the last unchanged, whatever
their names: each stage sets them aside in one column while it works.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import Vocabulary, encode_texts
from quarry.llm.jaccard_join import link_similar
from quarry.llm.line_quality import clean_lines
from quarry.llm.personal_data import redact
from quarry.llm.source_mix import mix_sources, word_count
from quarry.session import run_dir


ROW = "corpus_row_id"
OWN = ("doc_id", "text", "lang", "source", "n_chars", ROW)
REST = "corpus_other_columns"


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns that the stages don't know in one."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in OWN]
    return docs.select(*[c for c in docs.columns if c in OWN], *([F.struct(*others).alias(REST)] if others else []))


def put_back(result: DataFrame, columns: list[str]) -> list[Column]:
    """The ``columns`` of a table that was set aside, to be selected from ``result``."""
    return [result[c] if c in OWN else result[REST][c].alias(c) for c in columns]


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines, and documents that are short, repetitive or lose too much text."""
    judged = clean_lines(set_aside(docs)).where("kept")
    cleaned = judged.withColumns({"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")})
    return cleaned.select(*put_back(cleaned, docs.columns), F.monotonically_increasing_id().alias(ROW))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; missing ids come last."""
    groups = link_similar(docs.select(F.col(ROW).alias("doc_id"), "text"))
    grouped = docs.select(ROW, "doc_id").join(groups.select(F.col("doc_id").alias(ROW), "component_id"), ROW)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = grouped.groupBy("component_id").agg(F.min_by(ROW, order).alias(ROW))
    return docs.join(first.select(ROW), ROW, "left_semi").select([f"`{c}`" for c in docs.columns])


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials by their kind."""
    redacted = redact(set_aside(docs)).withColumn("n_chars", F.length("text").cast("long"))
    return redacted.select(put_back(redacted, docs.columns))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the source mix leaves out; one taken twice has two rows."""
    sized = docs.select(F.col(ROW).alias("doc_id"), F.array("source").alias("sources"), word_count(F.col("text")).alias("size"))
    taken = mix_sources(sized).where("taken > 0")
    times = taken.select(F.col("doc_id").alias(ROW), F.sequence(F.lit(1), F.expr("int(taken / size)")).alias("times"))
    repeated = set_aside(docs).join(times, ROW).withColumn("times", F.explode("times"))
    return repeated.select(put_back(repeated, docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; the tokens replace it."""
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = encode_texts(docs.select("doc_id", "source", "lang", "text"), vocabulary)
    return encoded.select("doc_id", "source", "lang", "tokens", F.size("tokens").cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_by_source),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
