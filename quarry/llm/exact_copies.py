"""Find exact copies of texts with DataFrame functions alone.

Texts meet by a 128-bit hash of their content and are then compared byte by
byte, so two texts that share a hash by accident stay apart.  Copies are
merged inside each task before anything is shuffled: however often a text
occurs, a task sends it once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null counts as empty."""
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\v\f\r", F.coalesce(text, F.lit("")))
    # most texts have no two spaces in a row and need no regular expression
    return F.when(F.contains(spaced, F.lit("  ")), F.regexp_replace(spaced, " +", " ")).otherwise(spaced)


def digest(text: Column) -> Column:
    """SHA-256 in hexadecimal; declared free of nulls, so joins on it add no test that would hash again."""
    return F.coalesce(F.sha2(text, 256), F.lit(""))


def mark_copies(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Tell for every row whether it is the one to keep of all rows with equal text.

    ``docs`` has ``doc_id`` (any integer) and ``text``; other columns are
    ignored, whatever their names.  Texts are equal when they are identical
    after :func:`normalised`, so null, empty and missing texts are one group and
    a text of white space alone is another.  Returns one row for each input row:
    ``doc_id, keep_id`` (smallest id with that text), ``group_size``, ``kept``
    and ``text_sha256`` of the normalised text.  A null id is kept only if no
    other row has the text.  Of rows that repeat both id and text one is kept.
    An empty table gives an empty result.

    ``content_hash`` brings equal texts together; a weak one costs time, not
    correctness.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised(F.col("text")).alias("text"))

    # grouping by the text itself is the comparison of bytes inside each hash
    groups = texts.groupBy(content_hash(F.col("text")).alias("hash"), "text").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    copied = groups.where("group_size > 1").select(digest(F.col("text")).alias("copied"), "keep_id", "group_size")

    # rows that repeat id and text are counted, and told apart only at the end
    rows = texts.groupBy(digest(F.col("text")).alias("text_sha256"), "doc_id").agg(F.count("*").cast("int").alias("times"))
    found = rows.join(copied, F.col("text_sha256") == F.col("copied"), "left")
    alone = F.col("copied").isNull()
    marked = found.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        "text_sha256",
        F.explode(F.sequence(F.lit(1), F.col("times"))).alias("time"),
    )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("time") == 1)
    return marked.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
