"""Find personal data by fixed forms, and by the contexts that such data stands in.

E-mail addresses, IP addresses, payment cards and phone numbers have forms that
can be checked.  Other identifiers are found by bootstrapping: known entities
(the checked ones and long hexadecimal keys) are the seeds; the one, two and
three words before them are lexical patterns.  Patterns and the strings they introduce form a
graph, on which Spark scores both sides in turn: a pattern is as good as the
share of its strings that are trusted, a string as good as its best pattern.
Patterns with a high score then reveal the identifiers that no form describes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow_text import text_slices
from quarry.session import reliable_checkpoint, ship_package

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a number never starts inside a run of digits, which keeps long runs cheap
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
IDENTIFIER = re.compile(r"[A-Za-z0-9_/+=.@-]")
IDENTIFIER_TAIL = re.compile(r"[A-Za-z0-9_/+=.@-]*")
OPENING = ("'", '"', "(", "<")
CONTEXT_WORDS = 3
CONTEXT_CHARS = 200
KEY = re.compile(r"(?=.*[0-9])(?=.*[a-f])[0-9a-f]{32,}", re.IGNORECASE)
SPANS = "array<struct<kind:string,start:int,end:int>>"


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment card numbers."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """Checked entities as (kind, start, end) in characters, by kind, then start."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            found.append(("email", start, last))
        at = text.find("@", max(at + 1, last))
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = "".join(DIGITS.findall(m[0])) if len(m[0]) < 40 else ""
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(map(len, DIGITS.findall(m[0]))) <= 15:
                found.append(("phone", *m.span()))
    return found


def fold(text: str) -> str:
    """``text`` in lower case, with every character in its place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def contexts(folded: str, start: int) -> list[str]:
    """The last one, two and three words before ``start``; fewer near the start of the text.

    Words that begin more than ``CONTEXT_CHARS`` earlier are left out as a whole.
    """
    cut = max(0, start - CONTEXT_CHARS)
    before = folded[cut:start]
    words = (before[:-1] if before[-1:] in OPENING else before).split()
    if cut and words and not folded[cut - 1].isspace() and not before[0].isspace():
        words = words[1:]  # the cut went through this word
    words = words[-CONTEXT_WORDS:]
    return [" ".join(words[at:]) for at in range(len(words))]


def find_candidates(text: str, entities: list[tuple[str, int, int]]) -> list[tuple[int, int, bool]]:
    """All checked entities, and strings of six or more characters with a digit.

    Gives (start, end, whether it is a seed).
    """
    known = {start: end for _, start, end in entities}
    found, last = [(start, end, True) for _, start, end in entities], 0
    for digits in DIGITS.finditer(text):
        start = digits.start()
        if start < last:
            continue
        while start > last and IDENTIFIER.match(text, start - 1):
            start -= 1
        last = known.get(start) or IDENTIFIER_TAIL.match(text, digits.end()).end()
        if last - start >= 6 and start not in known:
            found.append((start, last, bool(KEY.fullmatch(text, start, last))))
    return found


def compile_cues(patterns: frozenset[str]) -> re.Pattern:
    """Finds strings of six or more characters, with a digit or not, after the last word of a pattern."""
    words = sorted({re.escape(pattern.split()[-1]) for pattern in patterns})
    return re.compile(rf"""(?<!\S)(?:{"|".join(words)})\s*["'(<]?(?<![A-Za-z0-9_/+=.@-])(?=([A-Za-z0-9_/+=.@-]{{6,}}))""")


def find_introduced(
    text: str, entities: list[tuple[str, int, int]], patterns: frozenset[str], cues: re.Pattern
) -> Iterator[tuple[int, int, set[str]]]:
    """Strings that ``patterns`` introduce and that overlap no checked entity, as (start, end, their patterns)."""
    taken = sorted((start, end) for _, start, end in entities)
    folded, at, covered = fold(text), 0, 0
    for m in cues.finditer(folded):
        start, end = m.start(1), IDENTIFIER_TAIL.match(text, m.start(1)).end()
        while at < len(taken) and taken[at][0] < end:
            covered = max(covered, taken[at][1])
            at += 1
        if covered <= start and (found := patterns.intersection(contexts(folded, start))):
            yield start, end, found


def find_revealed(
    text: str, entities: list[tuple[str, int, int]], trusted: frozenset[str], cues: re.Pattern
) -> list[tuple[str, int, int]]:
    """The strings that a trusted pattern introduces, of kind ``other``."""
    return [("other", start, end) for start, end, _ in find_introduced(text, entities, trusted, cues)] if trusted else []


def trusted_patterns(uses: DataFrame, *, rounds: int = 3, min_strings: int = 5, min_score: float = 0.8) -> DataFrame:
    """Score patterns against the strings they introduce and return the good ones.

    ``uses`` has ``pattern, value, seed``.  A pattern needs ``min_strings``
    different strings; one string more, untrusted, is added to its share to
    distrust small numbers.
    """
    edges = reliable_checkpoint(uses.groupBy("pattern", "value").agg(F.max("seed").alias("seed")))
    support = edges.groupBy("pattern").agg(F.count("*").alias("strings")).where(f"strings >= {min_strings}")
    edges = reliable_checkpoint(edges.join(support, "pattern"))
    scored = edges.withColumn("trust", F.col("seed").cast("double"))
    for _ in range(rounds):
        patterns = scored.groupBy("pattern").agg((F.sum("trust") / (F.max("strings") + 1)).alias("score"))
        strings = edges.join(patterns, "pattern").groupBy("value").agg(F.max("score").alias("best"))
        scored = edges.join(strings, "value").withColumn("trust", F.when(F.col("seed"), 1.0).otherwise(F.col("best")))
    return patterns.where(F.col("score") >= min_score).select("pattern")


def _scan(docs: DataFrame, find: Callable[[str], Iterable[tuple]], seeds: bool) -> DataFrame:
    """What ``find`` yields for each text, without repeats in a slice: ``pattern, value`` and, with ``seeds``, ``seed``."""
    names, types = ["pattern", "value", "seed"][: 2 + seeds], [pa.string(), pa.string(), pa.bool_()][: 2 + seeds]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0):
            uses = {use for text in batch.column(0).to_pylist() if text for use in find(text)}
            columns = zip(*uses) if uses else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select("text").mapInArrow(scan, "pattern string, value string" + ", seed boolean" * seeds)


def find_special(text: str) -> Iterator[tuple[str, str, bool]]:
    """Any words before entities and strings with a digit: ``pattern, value, seed``."""
    folded = fold(text)
    for start, end, seed in find_candidates(text, find_entities(text)):
        yield from ((pattern, text[start:end], seed) for pattern in contexts(folded, start))


def find_followers(patterns: frozenset[str]) -> Callable[[str], Iterator[tuple[str, str]]]:
    """Finds the long words that follow ``patterns``, with little work for each: ``pattern, value``."""
    last_words = {pattern.split()[-1] for pattern in patterns}

    def find(text: str) -> Iterator[tuple[str, str]]:
        words = text.lower().split()
        for at in [i for i, word in enumerate(words[:-1]) if word in last_words]:
            value = words[at + 1]
            if len(value) >= 6:
                for first in range(max(0, at + 1 - CONTEXT_WORDS), at + 1):
                    pattern = " ".join(words[first : at + 1])
                    if pattern in patterns:
                        yield pattern, value

    return find


def drop_common_words(docs: DataFrame, special: DataFrame, patterns: frozenset[str], least: float = 0.2) -> frozenset[str]:
    """The patterns of which at least a share of ``least`` of all followers are special strings.

    Some words stand before so many entities that they look good, yet introduce any other word as
    well.  Only counts leave the tasks, so a common word costs no more than a rare one.
    """
    followers = _scan(docs, find_followers(patterns), False).groupBy("pattern").agg(F.approx_count_distinct("value", 0.02).alias("all"))
    strings = special.where(F.col("pattern").isin(list(patterns))).groupBy("pattern").agg(F.count("*").alias("special"))
    good = strings.join(followers, "pattern", "left").where(F.col("special") >= least * F.coalesce("all", F.lit(0)))
    return frozenset(row.pattern for row in good.select("pattern").collect())


def learn_patterns(docs: DataFrame) -> frozenset[str]:
    """The patterns that introduce personal data in ``docs``; only these reach the driver.

    Entities and strings with a digit are few, so they are scored first.  Of the
    patterns that are good so far, those that are common words are dropped.  The others are scored again
    with every string that they introduce.
    """
    ship_package(docs.sparkSession)
    special = reliable_checkpoint(_scan(docs, find_special, True).groupBy("pattern", "value").agg(F.max("seed").alias("seed")))
    likely = frozenset(row.pattern for row in trusted_patterns(special).collect())
    if likely:
        likely = drop_common_words(docs, special, likely)
    if not likely:
        return likely
    cues = compile_cues(likely)

    def find_all(text: str) -> Iterator[tuple[str, str, bool]]:
        for start, end, found in find_introduced(text, find_entities(text), likely, cues):
            yield from ((pattern, text[start:end], False) for pattern in found)

    uses = special.where(F.col("pattern").isin(list(likely))).unionByName(_scan(docs, find_all, True))
    return likely & frozenset(row.pattern for row in trusted_patterns(uses).collect())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``entities`` (checked forms) and ``revealed`` (identifiers
    found by context, kind ``other``) for every row, both arrays of ``kind,
    start, end`` in characters, end exclusive.  Null texts have no spans.
    Strings that overlap a checked entity are not revealed again.
    """
    trusted = learn_patterns(docs)
    cues = compile_cues(trusted)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def as_array(spans: list[list[tuple[str, int, int]]]) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in found] for found in spans], span)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            entities = [find_entities(t) for t in texts]
            revealed = [find_revealed(t, e, trusted, cues) for t, e in zip(texts, entities)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), as_array(entities), as_array(revealed)], ["doc_id", "entities", "revealed"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, f"doc_id long, entities {SPANS}, revealed {SPANS}"
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets, such as ``[EMAIL]``.

    Keeps every row and column.  Overlapping spans are replaced together, under
    the first one's kind; null texts stay null.
    """
    trusted = learn_patterns(docs)
    cues = compile_cues(trusted)
    at = docs.columns.index("text")

    def replace(text: str | None) -> str | None:
        if text is None:
            return None
        entities = find_entities(text)
        parts, last = [], 0
        for kind, start, end in sorted(entities + find_revealed(text, entities, trusted, cues), key=lambda s: (s[1], -s[2])):
            if start >= last:
                parts += [text[last:start], f"[{kind.upper()}]"]
            last = max(last, end)
        return "".join(parts) + text[last:]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, at):
            texts = pa.array(map(replace, batch.column(at).to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], texts, *batch.columns[at + 1 :]], batch.schema.names)

    return docs.mapInArrow(scan, docs.schema)


def count_personal_data(docs: DataFrame) -> DataFrame:
    """Counts by kind, all spans as text, and a digest of the checked ones."""
    found = find_personal_data(docs)
    write = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )

    def count(kind: str) -> Column:
        return F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(write(F.col("entities")), 256).alias("base_sha256"),
        write(F.concat("entities", "revealed")).alias("spans"),
    )
