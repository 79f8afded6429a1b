"""Turn messages that quote each other into conversations ordered by replies, without the quotes.

A quoted line has ``>`` marks in front, as many as its level: what ``>> x`` says
was ``> x`` in the quoted message, and ``x`` in an earlier one.  So a passage at some
level comes from the message that had it one level lower.  Neighbouring lines of
one level form a block.  Its lines and its sentences are hashed in a normal form,
so a quote is found again if it is partial or if a mail program has wrapped it anew.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.arrow_text import text_slices
from quarry.session import reliable_checkpoint, ship_package

MARKS = re.compile(r"[ \t]*(?:>[ \t]?)+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
INTRODUCTION = re.compile(r"On .+ wrote:\s*")


def quote_levels(text: str) -> list[tuple[int, str]]:
    """Each line's quote level and the line without its marks."""
    lines = []
    for line in text.split("\n"):
        marks = MARKS.match(line)
        lines.append((marks[0].count(">"), line[marks.end() :]) if marks else (0, line))
    return lines


def key(piece: str) -> int | None:
    """A hash of a passage in lower case with single spaces; null if it is blank."""
    words = piece.lower().split()
    return int.from_bytes(blake2b(" ".join(words).encode(errors="replace"), digest_size=8).digest(), "big", signed=True) if words else None


def cut_blocks(lines: list[tuple[int, str]]) -> Iterator[tuple[int, range, list[tuple[int, int, int | None]]]]:
    """Neighbouring lines of one level: the level, the lines, and the passages in them.

    Every line and every sentence is a passage: its first line, the one after its last, its hash.
    """
    first = 0
    for level, block in groupby(lines, key=lambda line: line[0]):
        texts = [line for _, line in block]
        pieces = [(first + i, first + i + 1, key(text)) for i, text in enumerate(texts)]
        joined = " ".join(texts)
        starts = list(accumulate((len(text) + 1 for text in texts), initial=0))
        ends = [m.span() for m in SENTENCE_END.finditer(joined)]
        for start, end in zip([0] + [e for _, e in ends], [s for s, _ in ends] + [len(joined)]):
            if end > start:
                pieces.append((first + bisect_right(starts, start) - 1, first + bisect_right(starts, end - 1), key(joined[start:end])))
        yield level, range(first, first + len(texts)), pieces
        first += len(texts)


def own_text(text: str, quoted: list[int]) -> str:
    """``text`` without the lines whose passages are ``quoted``, and without the lines that introduce these.

    A line goes if it is quoted itself or if all its sentences are.  Blank quoted lines go with those
    next to them, and so do blank lines around the rest.
    """
    if not quoted:
        return text
    lines, known = quote_levels(text), set(quoted)
    gone = [False] * len(lines)
    for level, block, pieces in cut_blocks(lines):
        if level:
            sentences = {at: True for at in block}
            for first, last, piece in pieces[len(block) :]:
                for at in range(first, last):
                    sentences[at] &= piece is None or piece in known
            for at, _, piece in pieces[: len(block)]:
                gone[at] = piece is not None and (piece in known or sentences[at])
    for order in (range(1, len(lines)), range(len(lines) - 2, -1, -1)):
        for at in order:
            beside = at - order.step
            gone[at] |= bool(lines[at][0]) and not lines[at][1].strip() and gone[beside]
    raw = text.split("\n")
    kept = [line for at, line in enumerate(raw) if not gone[at] and not (gone[at + 1 : at + 2] == [True] and INTRODUCTION.fullmatch(line))]
    return "\n".join(kept) if len(kept) == len(raw) else "\n".join(kept).strip("\r\n")


def _cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, 2):
        rows = {
            (conversation, turn, level, piece)
            for conversation, turn, text in zip(*(column.to_pylist() for column in batch.columns))
            for level, _, pieces in cut_blocks(quote_levels(text))
            for _, _, piece in pieces
            if piece is not None
        }
        columns, types = zip(*rows) if rows else [()] * 4, (pa.int64(), pa.int64(), pa.int32(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "turn", "level", "piece"])


def find_replies(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, reply_to, quoted`` for each message that quotes an earlier one of its conversation.

    A passage belongs to the latest earlier message that has it one level lower; the
    latest message so found is the one answered.  ``quoted`` has the hashes of all such passages.
    """
    texts = messages.where("text is not null and conv_id is not null and turn is not null")
    pieces = texts.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "text").mapInArrow(
        _cut_passages, "conv_id long, turn long, level int, piece long"
    )
    # each passage stands for itself and for the quote that a later message may make of it
    said = F.struct((F.col("level") + 1).alias("level"), F.col("turn").alias("source"))
    quotes = F.struct("level", F.lit(None).cast("long").alias("source"))
    both = reliable_checkpoint(pieces).select("conv_id", "turn", "piece", F.inline(F.array(said, quotes))).where("level > 0")
    earlier = Window.partitionBy("conv_id", "piece", "level").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("from", F.max("source").over(earlier)).where("source is null and from is not null")
    return found.groupBy("conv_id", "turn").agg(F.max("from").alias("reply_to"), F.collect_set("piece").alias("quoted"))


def _find_openings(replies: DataFrame) -> DataFrame:
    """Add ``thread``, the message that a chain of replies leads to, and ``depth``, its length.

    Each round doubles the distance looked ahead, so long chains take few rounds, and
    messages whose opening is known sit out the rest.
    """
    ahead = replies.select("*", F.col("reply_to").alias("thread"), F.lit(1).cast("long").alias("depth"), F.lit(True).alias("moved"))
    ahead = reliable_checkpoint(ahead)
    while not ahead.where("moved").isEmpty():
        onward = ahead.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("next"), F.col("depth").alias("more"))
        further = ahead.where("moved").join(onward, ["conv_id", "thread"], "left").select(
            "conv_id", "turn", "reply_to",
            F.coalesce("next", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moved"),
        )
        ahead = reliable_checkpoint(further.unionByName(ahead.where("not moved")))
    return ahead.drop("moved")


def link_quotes(messages: DataFrame) -> DataFrame:
    """Order conversations by replies and remove the quotes.

    ``messages`` has ``conv_id`` and ``turn`` (whole numbers), ``role`` and ``text``; other
    columns are ignored.  Returns for every row ``conv_id, thread, depth, turn, role``,
    ``reply_to`` (the turn that its quotes come from, or null) and ``text``
    without quotes.  ``thread`` is the turn that opens the chain of replies and ``depth`` the
    number of replies since.  Sorted by ``conv_id, thread, depth, turn``, every message follows
    the one it answers.

    A message that quotes nothing known opens a thread.  Lines that look like quotes but
    stand in no earlier message stay, such as ``>>> import os``.  Null texts stay null, and a
    text of known quotes only becomes empty.  Rows without ``conv_id`` or ``turn`` are kept
    and linked with nothing; rows that repeat both share their links.
    """
    ship_package(messages.sparkSession)
    messages = messages.select("conv_id", "turn", "role", "text")
    replies = reliable_checkpoint(find_replies(messages))
    links = _find_openings(replies.drop("quoted")).join(replies.select("conv_id", "turn", "quoted"), ["conv_id", "turn"])

    def strip_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 6):
            pairs = zip(batch.column(6).to_pylist(), batch.column(7).to_pylist())
            texts = [None if text is None else own_text(text, quoted) for text, quoted in pairs]
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], pa.array(texts, pa.string())], batch.schema.names[:7])

    linked = messages.join(links, ["conv_id", "turn"], "left").select(
        F.col("conv_id").cast("long"), F.coalesce("thread", "turn").cast("long").alias("thread"),
        F.coalesce("depth", F.lit(0)).cast("long").alias("depth"), F.col("turn").cast("long"),
        F.col("role").cast("string"), F.col("reply_to").cast("long"), "text", "quoted",
    )
    return linked.mapInArrow(
        strip_quotes, "conv_id long, thread long, depth long, turn long, role string, reply_to long, text string"
    )
