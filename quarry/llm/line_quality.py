"""Clean documents line by line, then reject those that lose too much text.

Every line is judged on its own by punctuation, navigation, boilerplate and
noise rules.  Failing lines are removed; a document is kept if most of its text
survives and the text as a whole has enough words and little repetition.  All
rules are built-in column functions over arrays inside the row: nothing is
shuffled, and one document's length bounds the memory.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# phrases, in lower case, that page templates, not authors, put into a text
BOILERPLATE = (
    "accept cookies", "use of cookies", "uses cookies", "cookie policy", "privacy policy", "terms of use",
    "terms of service", "all rights reserved", "enable javascript", "lorem ipsum", "click here",
    "subscribe to our", "sign up for", "follow us on", "share on facebook", "share on twitter",
    "licensed under", "license, version",
)


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often lambdas inside use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _count(text: Column, characters: str) -> Column:
    """How many characters of ``text`` belong to a character class."""
    return F.regexp_count(text, F.lit(f"[{characters}]"))


def repeated_window_words(words: Column) -> Column:
    """Words that lie in a three-word window found more than once in the array.

    If all window hashes differ, there are none.  Else the hashes are sorted
    with the window's position in their lowest bits, so that equal windows
    become neighbours.
    """
    n = F.size(words)
    windows = F.slice(F.arrays_zip(words, F.slice(words, 2, n), F.slice(words, 3, n)), 1, F.greatest(n - 2, F.lit(0)))

    def covered(hashes: Column) -> Column:
        above_positions = F.pow(F.lit(2), F.length(F.bin(F.size(hashes)))).cast("long")
        return _bind(above_positions, lambda room: covered_words(hashes, room))

    def covered_words(hashes: Column, room: Column) -> Column:
        keys = F.transform(hashes, lambda h, i: h.bitwiseAND(-room).bitwiseOR(i.cast("long")))
        starts = F.transform(_bind(F.sort_array(keys), lambda k: _neighbours(k, room)), lambda k: k.bitwiseAND(room - 1))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda p: F.array(p, p + 1, p + 2)))))

    return _bind(
        F.transform(windows, lambda w: F.xxhash64(w)),
        lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes)),
    )


def _neighbours(keys: Column, room: Column) -> Column:
    """The sorted ``keys`` that equal the one before or after them, but for the bits below ``room``."""

    def same(key: Column, i: Column) -> Column:
        after = F.get(keys, i + 1).bitwiseXOR(key)
        before = F.get(keys, i - 1).bitwiseXOR(key)
        return ((after >= 0) & (after < room)) | ((before >= 0) & (before < room))

    return F.filter(keys, same)


def line_fails(line: Column) -> Column:
    """Whether a line is navigation, boilerplate, shouting, symbol noise or a loose fragment."""
    length = F.length(line)
    noise = _count(line, SYMBOLS)
    navigation = (noise >= 3) & (_count(line, "|»›") >= 3)
    shouting = (length >= 10) & (_count(line, r"\p{Lu}") * 5 > length * 2)
    ended = F.substring(line, -8, 8).rlike(r"""[.!?:;,…。！？"'”’)\]][\x20\x09-\x0D]*$""")
    return navigation | (noise * 25 > length) | shouting | ((length < 30) & ~ended) | _is_boilerplate(line)


def _is_boilerplate(line: Column) -> Column:
    """Whether template phrases make up a fifth of the line or more; prose that mentions one stays."""

    def phrase_chars(lower: Column) -> Column:
        return reduce(add, (F.regexp_count(lower, F.lit(phrase)) * len(phrase) for phrase in BOILERPLATE))

    def substantial(lower: Column) -> Column:
        found = reduce(or_, (lower.contains(phrase) for phrase in BOILERPLATE))
        return found & (phrase_chars(lower) * 5 >= F.length(lower))

    return _bind(F.lower(line), substantial)


def clean_lines(
    docs: DataFrame, *, min_words: int = 50, max_repeated: float = 0.5, max_lost: float = 0.3
) -> DataFrame:
    """Judge the whole text of every row and remove its failing lines.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, lost_share, kept`` and ``clean_text``; columns of these names
    are replaced.  Null texts count as empty: no words, base failed, not kept,
    and ``clean_text`` is empty.  Blank lines stay in ``clean_text``, as they part
    paragraphs, but do not count in the measures.  ``lost_share`` is the share of visible lines'
    characters that the line rules remove.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    has_word = lambda line: line.rlike(WORD)
    split = docs.withColumns(
        {
            "words": F.array_remove(F.split(text, SPACE, -1), ""),
            "all_lines": F.split(text, "\n", -1),
            "n_symbols": _count(text, SYMBOLS).cast("long"),
        }
    )
    size = lambda lines: F.aggregate(lines, F.lit(0), lambda total, line: total + F.length(line))
    measured = split.withColumn("lines", F.filter("all_lines", has_word)).withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "n_repeat_words": repeated_window_words(F.col("words")).cast("long"),
            "good_lines": F.filter("all_lines", lambda line: ~has_word(line) | ~line_fails(line)),
            "all_chars": size(F.col("lines")),
        }
    )
    return (
        measured.withColumns(
            {
                "base_failed": (F.col("n_words") < min_words)
                | (F.col("n_repeat_words") > max_repeated * F.col("n_words")),
                "lost_share": F.coalesce(1 - F.try_divide(size(F.filter("good_lines", has_word)), F.col("all_chars")), F.lit(0.0)),
                "clean_text": F.array_join("good_lines", "\n"),
            }
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost))
        .drop("words", "all_lines", "lines", "good_lines", "all_chars")
    )
