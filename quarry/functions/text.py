"""Column expressions for text: tokens, fields and word pairs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of the ASCII letters a to z after lowercasing.
WORD_PATTERN = "[a-z]+"
# A field is a maximal run of characters other than white space.
FIELD_PATTERN = r"\S+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Lowercase word tokens of a line, in order, repeats kept.

    Lowercasing uses the full Unicode mapping (``İ`` becomes ``i`` plus a
    combining dot), then every character outside a-z separates tokens, so
    ``pleas'd`` gives ``pleas``, ``d``.  A null line gives an empty array.
    """
    text = F.coalesce(_col(line), F.lit(""))
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def fields(line: Column | str) -> Column:
    """White-space separated fields of a line; leading and trailing blanks ignored."""
    text = F.coalesce(_col(line), F.lit(""))
    return F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 0)


def limit_tokens(toks: Column | str, n: int | None = 40, distinct: bool = False) -> Column:
    """The first ``n`` tokens, then, when ``distinct``, first occurrences only.

    Truncation comes first, so a word first seen after position ``n`` is absent.
    """
    t = _col(toks)
    if n is not None:
        t = F.slice(t, 1, n)
    if distinct:
        t = F.array_distinct(t)
    return t


def adjacent_pairs(toks: Column | str) -> Column:
    """Ordered adjacent pairs ``struct(w1, w2)`` of a token array.

    A line of k tokens gives k - 1 pairs, none when k < 2.
    """
    t = _col(toks)
    n_pairs = F.greatest(F.size(t) - 1, F.lit(0))
    return F.zip_with(
        F.slice(t, 1, n_pairs),
        F.slice(t, 2, n_pairs),
        lambda a, b: F.struct(a.alias("w1"), b.alias("w2")),
    )


def unordered_pairs(distinct_toks: Column | str) -> Column:
    """Every pair ``struct(x, y)`` with ``x < y`` of an array of distinct tokens.

    The array is bounded by the caller (for example by ``limit_tokens``), so a
    line yields at most n * (n - 1) / 2 pairs.
    """
    u = _col(distinct_toks)
    return F.flatten(
        F.transform(
            u,
            lambda x, i: F.transform(
                F.slice(u, i + 2, F.size(u)),
                lambda y: F.struct(F.least(x, y).alias("x"), F.greatest(x, y).alias("y")),
            ),
        )
    )
