"""Corpus jobs over the ``corpus_lines`` table of a tables folder.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; report jobs
also write their result as CSV under ``out_dir`` (a fresh folder under the
shared checkpoint root when not given).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ordering, text
from quarry.session import run_dir
from quarry.sources.tables import export_csv, load_table, small_result, stored_result


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "corpus_lines")


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every corpus line."""
    return text.tokenize(corpus(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token in the corpus."""
    return text.word_count(corpus(spark, tables_dir))


def word_count_top10_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, ties broken by the word; written as CSV."""
    counts = text.word_count(corpus(spark, tables_dir))
    top = small_result(ordering.top_k(counts, [F.col("count").desc(), F.col("token")], k).select("rank", "token", "count"))
    out_dir = out_dir or run_dir(spark, "word_count_top10")
    export_csv(top, f"{out_dir}/top_words", single_file=True)
    return top


def followers_report_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, anchor: str = "perfect", min_count: int = 2
) -> DataFrame:
    """Words that follow ``anchor`` at least ``min_count`` times, ranked; written as CSV."""
    found = text.followers(corpus(spark, tables_dir), anchor=anchor, min_count=min_count)
    out_dir = out_dir or run_dir(spark, "followers")
    # Ranking every follower: number rows per (count, first two letters), which
    # are contiguous runs of the ranking order, instead of one global window.
    keyed = found.withColumn("_neg", -F.col("count"))
    numbered = ordering.number_rows(
        keyed, order_cols=["_neg", "follower"], bucket_cols=[F.col("_neg"), F.substring("follower", 1, 2)], out_col="_pos"
    )
    ranked = stored_result(
        numbered.select((F.col("_pos") + 1).cast("int").alias("rank"), "follower", "count"),
        f"{out_dir}/followers_table",
    )
    export_csv(ranked.orderBy("rank"), f"{out_dir}/followers")
    return ranked


def limit_tokens(spark: SparkSession, tables_dir: str, n: int = 40, distinct: bool = True) -> DataFrame:
    """Per line: first ``n`` tokens, first occurrences only."""
    return text.limit_line_tokens(corpus(spark, tables_dir), n=n, distinct=distinct)


def same_line_pmi(spark: SparkSession, tables_dir: str, max_tokens: int = 40, min_count: int = 5) -> DataFrame:
    """Same-line PMI in pairs form."""
    return text.pmi_pairs(corpus(spark, tables_dir), max_tokens=max_tokens, min_count=min_count)


def same_line_pmi_report_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_tokens: int = 40, min_count: int = 5
) -> DataFrame:
    """Same-line PMI: pairs form sorted by pmi, then x, y, and stripes form, both as CSV."""
    out_dir = out_dir or run_dir(spark, "same_line_pmi")
    pairs = stored_result(
        text.pmi_pairs(corpus(spark, tables_dir), max_tokens=max_tokens, min_count=min_count), f"{out_dir}/pmi_pairs_table"
    )
    export_csv(pairs.orderBy(F.col("pmi").desc(), "x", "y"), f"{out_dir}/pmi_pairs")
    export_csv(text.pmi_stripes(pairs), f"{out_dir}/pmi_stripes")
    return pairs


def pmi_stripes(spark: SparkSession, tables_dir: str, max_tokens: int = 40, min_count: int = 5) -> DataFrame:
    """Same-line PMI with every pair in both directions."""
    return text.pmi_stripes(same_line_pmi(spark, tables_dir, max_tokens, min_count))


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of ordered adjacent word pairs."""
    return text.bigram_counts(corpus(spark, tables_dir))


def bigram_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative frequency of each bigram given its first word."""
    return text.bigram_frequency(text.bigram_counts(corpus(spark, tables_dir)))


def bigram_stripes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One follower map per first word."""
    return text.bigram_stripes(text.bigram_counts(corpus(spark, tables_dir)))


def frequency_order():
    return [F.col("rel_freq").desc(), F.col("count").desc(), F.col("w1"), F.col("w2")]


class ResultMismatch(AssertionError):
    """Two ways of computing one result disagree."""


def bigram_frequency_top50_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 50) -> DataFrame:
    """Top ``k`` bigrams by relative frequency, computed as pairs and as stripes.

    Both forms share the bigram counts; the job checks that their top lists
    agree before writing the CSV report.
    """
    # reused by both forms inside this job only; its lineage is one scan and
    # one aggregation, so a cache (rebuilt cheaply after executor loss) suffices
    counts = text.bigram_counts(corpus(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    cols = ["rank", "w1", "w2", "rel_freq", "count"]
    pairs_top = ordering.top_k(text.bigram_frequency(counts), frequency_order(), k).select(*cols)
    stripes_top = ordering.top_k(text.stripes_to_frequency(text.bigram_stripes(counts)), frequency_order(), k).select(*cols)
    pairs_top = small_result(pairs_top)
    stripes_top = small_result(stripes_top)
    counts.unpersist()
    if [tuple(r) for r in pairs_top.collect()] != [tuple(r) for r in stripes_top.collect()]:
        raise ResultMismatch("pairs and stripes forms give different top bigrams")
    out_dir = out_dir or run_dir(spark, "bigram_frequency_top")
    export_csv(pairs_top, f"{out_dir}/bigram_frequency_top", single_file=True)
    return pairs_top


def bigram_pmi(spark: SparkSession, tables_dir: str, max_tokens: int = 40, min_count: int = 10) -> DataFrame:
    """PMI of adjacent word pairs within the first ``max_tokens`` tokens."""
    return text.bigram_pmi(corpus(spark, tables_dir), max_tokens=max_tokens, min_count=min_count)


def bigram_pmi_top100_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 100, max_tokens: int = 40, min_count: int = 10
) -> DataFrame:
    """The ``k`` adjacent pairs with the highest PMI; written as CSV."""
    scored = text.bigram_pmi(corpus(spark, tables_dir), max_tokens=max_tokens, min_count=min_count)
    order = [F.col("pmi").desc(), F.col("count").desc(), F.col("w1"), F.col("w2")]
    top = small_result(ordering.top_k(scored, order, k).select("rank", "w1", "w2", "pmi", "count"))
    out_dir = out_dir or run_dir(spark, "bigram_pmi_top")
    export_csv(top, f"{out_dir}/bigram_pmi_top", single_file=True)
    return top


def approx_distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of the vocabulary size, with the exact token total."""
    return text.approx_distinct_tokens(corpus(spark, tables_dir))


def approx_heavy_hitter_words(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Words that make up at least ``share`` of all token occurrences."""
    return text.heavy_hitter_words(corpus(spark, tables_dir), share=share)


def count_words_of_files(spark: SparkSession, path: str) -> DataFrame:
    """Word counts over a library of text files, stored as ``path/file_name=<name>/`` text parts.

    A long text may be split into parts; it counts as one file.
    """
    lines = spark.read.schema("line string, file_name string").text(path)
    return text.word_count_by_file(lines)


def file_keywords_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` words that set each text of the library apart from the others; written as CSV."""
    out_dir = out_dir or run_dir(spark, "file_keywords")
    keywords = stored_result(text.file_keywords(corpus(spark, tables_dir), k), f"{out_dir}/file_keywords_table")
    export_csv(keywords, f"{out_dir}/file_keywords")
    return keywords


def phrase_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often, and where first, the words of each stored query stand side by side."""
    return text.phrase_matches(corpus(spark, tables_dir), load_table(spark, tables_dir, "search_queries"))
