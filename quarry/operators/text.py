"""Corpus statistics: word counts, followers, bigrams, stripes and PMI.

Input is a DataFrame of text lines (one row per line).  Every statistic is a
map-side-combined aggregation: Spark counts inside each task before the
shuffle, so a word that makes up a large share of the corpus never sends more
than one partial row per task.  No pair crosses a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import limit_tokens, tokens
from quarry.session import reliable_checkpoint

# Marks that phrases are told apart by before the shuffle; bounds what every task holds of them.
PHRASE_MARKS = 1 << 20


def tokenize(lines: DataFrame, col: str = "line", key: str = "line_id") -> DataFrame:
    """``(key, tokens)``: lowercase a-z word tokens of every line, repeats kept."""
    return lines.select(key, tokens(col).alias("tokens"))


def limit_line_tokens(lines: DataFrame, n: int = 40, distinct: bool = True, col: str = "line", key: str = "line_id") -> DataFrame:
    """``(key, tokens)``: the first ``n`` tokens, then first occurrences only."""
    return lines.select(key, limit_tokens(tokens(col), n, distinct).alias("tokens"))


def word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(token, count)``: occurrences of every token over all lines."""
    return (
        lines.select(F.explode(tokens(col)).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def token_totals(lines: DataFrame, col: str = "line") -> DataFrame:
    """One row: ``total_tokens``, the number of token occurrences."""
    return lines.select(F.coalesce(F.sum(F.size(tokens(col))), F.lit(0)).cast("long").alias("total_tokens"))


def bigram_counts(lines: DataFrame, col: str = "line", max_tokens: int | None = None) -> DataFrame:
    """``(w1, w2, count)``: ordered adjacent pairs within a line.

    With ``max_tokens`` only pairs inside the first ``max_tokens`` tokens count.
    """
    toks = limit_tokens(tokens(col), max_tokens) if max_tokens else tokens(col)
    return (
        _adjacent(lines.select(toks.alias("t")))
        .groupBy("w1", "w2")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _adjacent(tokenized: DataFrame) -> DataFrame:
    """``(w1, w2)`` rows of adjacent tokens of the array column ``t``.

    Each token is paired with the one after it by position; ``posexplode`` and
    ``get`` stay in generated code, unlike a lambda over the array.
    """
    return (
        tokenized.select("t", F.posexplode("t").alias("i", "w1"))
        .select("w1", F.get(F.col("t"), F.col("i") + 1).alias("w2"))
        .where(F.col("w2").isNotNull())
    )


def followers(lines: DataFrame, anchor: str = "perfect", min_count: int = 2, col: str = "line") -> DataFrame:
    """``(follower, count)``: tokens right after ``anchor`` on the same line.

    The anchor filter runs before the shuffle, so only follower rows move.
    Followers seen fewer than ``min_count`` times are dropped.
    """
    pairs = _adjacent(lines.select(tokens(col).alias("t"))).where(F.col("w1") == F.lit(anchor))
    return (
        pairs.groupBy(F.col("w2").alias("follower"))
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") >= min_count)
    )


def _first_word_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("w1").agg(F.sum("count").alias("_total"))


def bigram_frequency(counts: DataFrame) -> DataFrame:
    """``(w1, w2, rel_freq, count)`` from bigram counts.

    ``rel_freq = count(w1, w2) / count(w1, *)``, the denominator counting only
    bigrams that start with ``w1``.  The per-word totals are a pre-aggregated
    table joined back on ``w1``; adaptive execution broadcasts it when small and
    splits a skewed ``w1`` otherwise.
    """
    totals = _first_word_totals(counts)
    return counts.join(totals, "w1").select(
        "w1",
        "w2",
        (F.col("count").cast("double") / F.col("_total").cast("double")).alias("rel_freq"),
        "count",
    )


def bigram_stripes(counts: DataFrame) -> DataFrame:
    """``(w1, followers, total)``: one follower map per first word."""
    return counts.groupBy("w1").agg(
        F.map_from_entries(F.collect_list(F.struct("w2", "count"))).alias("followers"),
        F.sum("count").alias("total"),
    )


def stripes_to_frequency(stripes: DataFrame) -> DataFrame:
    """Normalise and flatten stripes into ``(w1, w2, rel_freq, count)``."""
    return stripes.select(
        "w1",
        F.explode("followers").alias("w2", "count"),
        "total",
    ).select(
        "w1",
        "w2",
        (F.col("count").cast("double") / F.col("total").cast("double")).alias("rel_freq"),
        "count",
    )


def pmi_pairs(lines: DataFrame, max_tokens: int = 40, min_count: int = 5, col: str = "line") -> DataFrame:
    """Same-line PMI ``(x, y, pmi, count)``, one row per pair with ``x < y``.

    Per line: first ``max_tokens`` tokens, first occurrences only, lines with
    fewer than two left are dropped.  ``N`` counts surviving lines, ``c(x)`` and
    ``c(x, y)`` count surviving lines holding them, and
    ``pmi = log10(c(x, y) * N / (c(x) * c(y)))`` for ``c(x, y) >= min_count``.

    One scan and one shuffle count everything: each surviving line emits a
    line marker ``(null, null)``, one ``(w, null)`` per distinct word and one
    ``(x, y)`` per pair, and a single map-side-combined aggregation counts them
    all.  The rows come from two nested explodes, which stay in generated code.  The pairs of a line are bounded by ``max_tokens``.  The aggregate is
    checkpointed once, so ``N``, the marginals and the pair counts are read
    from it instead of rescanning the corpus.
    """
    # Every word of a surviving line pairs with the words after it; the second
    # explode also yields null (the word's own marginal row) and, for the
    # first word only, a marker that stands for the line.  '#' is never a token.
    u = F.col("u")
    survivors = F.when(F.size(u) >= 2, u)
    later = F.concat(
        F.array(F.lit(None).cast("string")),
        F.when(F.col("i") == 0, F.array(F.lit("#"))).otherwise(F.array().cast("array<string>")),
        F.slice(u, F.col("i") + 2, F.size(u)),
    )
    y = F.col("y")
    is_marker = y == F.lit("#")
    counted = reliable_checkpoint(
        lines.select(limit_tokens(tokens(col), max_tokens, distinct=True).alias("u"))
        .select("u", F.posexplode(survivors).alias("i", "x"))
        .select("x", F.explode(later).alias("y"))
        .select(
            F.when(is_marker, F.lit(None)).when(y.isNull(), F.col("x")).otherwise(F.least("x", y)).alias("x"),
            F.when(is_marker | y.isNull(), F.lit(None)).otherwise(F.greatest("x", y)).alias("y"),
        )
        .groupBy("x", "y")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("y").isNull() | (F.col("count") >= min_count))
    )
    n_lines = counted.where(F.col("x").isNull()).select(F.sum("count").cast("double")).scalar()
    marginals = counted.where(F.col("x").isNotNull() & F.col("y").isNull()).select(F.col("x").alias("w"), F.col("count").alias("c"))
    pair_counts = counted.where(F.col("y").isNotNull())
    cx = marginals.select(F.col("w").alias("x"), F.col("c").alias("cx"))
    cy = marginals.select(F.col("w").alias("y"), F.col("c").alias("cy"))
    return (
        pair_counts.join(cx, "x")
        .join(cy, "y")
        .select(
            "x",
            "y",
            F.log10(
                F.col("count").cast("double") * n_lines / (F.col("cx").cast("double") * F.col("cy").cast("double"))
            ).alias("pmi"),
            "count",
        )
    )


def pmi_stripes(pairs: DataFrame) -> DataFrame:
    """Stripes form of same-line PMI: each ``x < y`` row in both directions."""
    return pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("x"), F.col("y"), F.col("pmi"), F.col("count")),
                F.struct(F.col("y").alias("x"), F.col("x").alias("y"), F.col("pmi"), F.col("count")),
            )
        )
    )


def bigram_pmi(lines: DataFrame, max_tokens: int = 40, min_count: int = 10, col: str = "line") -> DataFrame:
    """PMI of ordered adjacent pairs ``(w1, w2, pmi, count)``.

    Bigrams come from the first ``max_tokens`` tokens of each line, repeats
    kept.  ``N`` is the total number of bigrams and the marginals
    ``c(w1, *)`` and ``c(*, w2)`` are taken before the ``min_count`` filter.
    The pair counts are checkpointed once and the totals read from them.
    """
    counts = reliable_checkpoint(bigram_counts(lines, col=col, max_tokens=max_tokens))
    total = counts.select(F.sum("count").cast("double")).scalar()
    left = counts.groupBy("w1").agg(F.sum("count").alias("c1"))
    right = counts.groupBy("w2").agg(F.sum("count").alias("c2"))
    return (
        counts.where(F.col("count") >= min_count)
        .join(left, "w1")
        .join(right, "w2")
        .select(
            "w1",
            "w2",
            F.log10(
                F.col("count").cast("double") * total / (F.col("c1").cast("double") * F.col("c2").cast("double"))
            ).alias("pmi"),
            "count",
        )
    )


def approx_distinct_tokens(lines: DataFrame, rsd: float = 0.005, col: str = "line") -> DataFrame:
    """One row: an HyperLogLog++ estimate of distinct tokens and the exact token total.

    ``rsd`` is the relative standard deviation of the estimate; the default
    keeps the error within 2% with a margin of four deviations.  Each task
    builds a fixed-size sketch, so memory does not grow with the vocabulary.
    """
    toks = lines.select(F.explode(tokens(col)).alias("token"))
    return toks.agg(
        F.approx_count_distinct("token", rsd).cast("long").alias("distinct_tokens"),
        F.count(F.lit(1)).cast("long").alias("total_tokens"),
    )


def heavy_hitter_words(lines: DataFrame, share: float = 0.001, col: str = "line") -> DataFrame:
    """``(token, est_count)``: tokens that make up at least ``share`` of all occurrences.

    Counting is the map-side-combined word count, so the reported counts are
    exact, which is within any approximation bound; the threshold is a scalar
    subquery over the same counts.
    """
    counts = word_count(lines, col=col)
    total = counts.select(F.sum("count").cast("double")).scalar()
    return counts.where(F.col("count").cast("double") >= F.lit(share) * total).select(
        "token", F.col("count").alias("est_count")
    )


def file_word_counts(lines: DataFrame, col: str = "line", file_col: str = "file_name") -> DataFrame:
    """``(file_col, token, count)``: occurrences of every token in each file."""
    return (
        lines.select(file_col, F.explode(tokens(col)).alias("token"))
        .groupBy("token", file_col)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def word_count_by_file(lines: DataFrame, col: str = "line", file_col: str = "file_name") -> DataFrame:
    """``(token, count, files)``: occurrences of every token, and the number of files that hold it."""
    per_file = file_word_counts(lines, col, file_col)
    return per_file.groupBy("token").agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("files"))


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set each file apart: ``(file_name, rank, token, count, files, weight)``.

    A word weighs its ``count`` in the file times the decimal logarithm of how rare it is:
    all files, those without words included, by the ``files`` that hold it.  Words of
    every file are left out.  Equal weights, rounded to nine decimals, are ordered by the word.
    """
    counts = reliable_checkpoint(file_word_counts(lines))
    total = lines.agg(F.count_distinct("file_name")).first()[0]
    rare = counts.groupBy("token").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") < total)
    weight = F.round(F.col("count") * F.log10(F.lit(float(total)) / F.col("files")), 9)
    # the window keeps k rows per task and file before the shuffle
    best = Window.partitionBy("file_name").orderBy(F.col("weight").desc(), "token")
    ranked = counts.join(rare, "token").withColumn("weight", weight).withColumn("rank", F.row_number().over(best).cast("int"))
    return ranked.where(F.col("rank") <= k).select("file_name", "rank", "token", "count", "files", "weight")


def phrase_matches(lines: DataFrame, queries: DataFrame) -> DataFrame:
    """Where the words of each query stand side by side: ``(query_id, phrase, occurrences, lines, files, first_line_id)``.

    A phrase is the query's tokens; it never crosses a line, and overlapping occurrences all
    count.  ``first_line_id`` is the first line that holds it, by file name and line number.
    Queries without tokens, and phrases that no line holds, have zero counts and no first line.
    ``line_id`` must be unique.
    """
    asked = reliable_checkpoint(queries.select("query_id", F.array_join(tokens("query"), " ").alias("phrase")))
    phrases = asked.where("phrase != ''").select("phrase").distinct()
    # a line is read once for each number of words that phrases have
    n_words = F.size(F.split("phrase", " "))
    lengths = [r[0] for r in phrases.select(n_words).distinct().orderBy(n_words).collect()]
    split = lines.select("file_name", "line_no", "line_id", tokens("line").alias("t"))
    runs = [F.col("t") if n == 1 else _runs(F.col("t"), n) for n in lengths] or [F.array().cast("array<string>")]
    runs = F.concat(*runs)
    # every run of a line, then each different one: both are counted inside the tasks, so no line is shuffled
    read = split.select("file_name", "line_no", "line_id", F.posexplode(F.array(runs, F.array_distinct(runs))).alias("once", "runs"))
    spoken = read.select("file_name", "line_no", "line_id", "once", F.explode("runs").alias("phrase"))
    # most runs are no phrase and go first; the few that share a mark with one find no query in the end
    mark = F.pmod(F.xxhash64("phrase"), F.lit(PHRASE_MARKS)).alias("mark")
    marks = phrases.select(mark).distinct()
    per_file = (
        spoken.withColumn("mark", mark)
        .join(F.broadcast(marks), "mark", "left_semi")
        .groupBy("phrase", "file_name")
        .agg(
            F.count_if(F.col("once") == 0).alias("occurrences"),
            F.count_if(F.col("once") == 1).alias("lines"),
            F.min(F.struct("line_no", "line_id")).alias("first"),
        )
    )
    found = per_file.groupBy("phrase").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("files"),
        F.min(F.struct("file_name", "first")).alias("first"),
    )
    return (
        asked.join(found, "phrase", "left")
        .fillna(0, ["occurrences", "lines", "files"])
        .select("query_id", "phrase", "occurrences", "lines", "files", F.col("first.first.line_id").alias("first_line_id"))
    )


def _runs(toks: Column, n: int) -> Column:
    """Every run of ``n`` neighbouring tokens, joined by spaces."""
    starts = F.when(F.size(toks) >= n, F.sequence(F.lit(1), F.size(toks) - (n - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.array_join(F.slice(toks, i, n), " "))
