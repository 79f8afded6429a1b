"""Remove long byte strings that occur more than once in a corpus.

A window is a string of ``WINDOW`` bytes; every byte that a repeated window
covers goes.  Comparing all windows directly would multiply the corpus, so they
are grouped first: each window is filed under the smallest hash among its
``GRAM``-byte substrings.  Equal windows have equal smallest hashes, and
neighbouring windows mostly share theirs, so a text falls into runs of windows
with one anchor each.

- A run whose whole content occurs elsewhere is repeated entirely.
- A run whose anchor occurs nowhere else holds no repeated window.
- The rest, at the edges of copied passages, is cut into blocks of ``BLOCK``
  windows at equal distances from the anchor.  Blocks are sorted out in the same
  way, with the bytes that all windows of a block share as their anchor.
- Only for what is left of them, single windows are compared.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow_text import text_bytes, text_slices
from quarry.llm.text_hash import SpanHasher, mix
from quarry.session import run_dir, ship_package

WINDOW = 200
GRAM = 64
BLOCK = 16
PIECES = "doc_id long, start long, windows long, before long, core long, content long"


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: text index, start in its text, windows, bytes before the anchor, anchor, content."""
    n = len(data)
    windows = n - WINDOW + 1
    if windows <= 0:
        return tuple(np.empty(0, dtype=np.int64) for _ in range(6))
    span = SpanHasher(data)
    grams = n - GRAM + 1
    hashes = mix((span.sums[GRAM:] - span.sums[:-GRAM]) * span.inverse[:grams])
    # the position in the lowest bits: the first of equal hashes is the anchor
    room = np.uint64(n.bit_length())
    lowest = (hashes >> room << room) | np.arange(grams, dtype=np.uint64)
    wide, reach = WINDOW - GRAM + 1, 1
    while reach * 2 <= wide:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    lowest = np.minimum(lowest[:windows], lowest[wide - reach : wide - reach + windows])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:windows]
    inside = np.arange(windows) + WINDOW <= offsets[text + 1]
    changed = (lowest[1:] != lowest[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    starts = np.concatenate([[0], np.flatnonzero(changed) + 1])
    ends = np.append(starts[1:], windows)
    starts, ends = starts[inside[starts]], ends[inside[starts]]
    at = (lowest[starts] & ((np.uint64(1) << room) - np.uint64(1))).astype(np.int64)
    text = text[starts]
    content = span(starts, ends - 1 + WINDOW)
    return text, starts - offsets[text], ends - starts, at - starts, hashes[at].view(np.int64), content.view(np.int64)


def _cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, 1):
        text, *facts = anchored_runs(*text_bytes(batch.column(1)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(text)), *map(pa.array, facts)],
            ["doc_id", "start", "windows", "before", "core", "content"],
        )


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges that begin at ``starts``, and the index of the range of each."""
    owner = np.repeat(np.arange(len(starts)), lengths)
    first = np.cumsum(lengths) - lengths
    return starts[owner] + np.arange(len(owner)) - first[owner], owner


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of the given runs, with the hash of each window."""
    for batch in text_slices(batches, 1):
        data, offsets = text_bytes(batch.column(1))
        span = SpanHasher(data)
        runs = batch.column(2).flatten()
        text = np.repeat(np.arange(len(batch)), np.asarray(pc.list_value_length(batch.column(2))))
        start, windows, before = (np.asarray(column) for column in runs.flatten())
        # texts whose keys collide get each other's runs, which may pass the end of a shorter text
        inside = start + windows + WINDOW - 1 <= np.diff(offsets)[text]
        text, start, windows, before = (values[inside] for values in (text, start, windows, before))
        anchor = start + before + offsets[text]
        nearest = before - windows + 1  # distance from the last window's start to the anchor
        block, run = _ranges(nearest // BLOCK, before // BLOCK - nearest // BLOCK + 1)
        low = np.maximum(nearest[run], block * BLOCK)
        high = np.minimum(before[run], block * BLOCK + BLOCK - 1)
        first, sizes = anchor[run] - high, high - low + 1
        shared = anchor[run] - block * BLOCK
        core = span(shared, shared - BLOCK + 1 + WINDOW)
        content = span(first, first + sizes - 1 + WINDOW)
        each, _ = _ranges(first, sizes)
        hashes = pa.array(span(each, each + WINDOW).view(np.int64))
        bounds = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        facts = (first - offsets[text[run]], sizes, high, core.view(np.int64), content.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(text[run])), *map(pa.array, facts), pa.ListArray.from_arrays(bounds, hashes)],
            ["doc_id", "start", "windows", "before", "core", "content", "hashes"],
        )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, 1):
        kept, counts = [], []
        for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            data = np.frombuffer((text or "").encode(), dtype=np.uint8)
            change = np.zeros(len(data) + 1, dtype=np.int64)
            if runs:
                start = np.array([r["start"] for r in runs])
                end = start + np.array([r["windows"] for r in runs]) + WINDOW - 1
                np.add.at(change, np.minimum(start, len(data)), 1)
                np.add.at(change, np.minimum(end, len(data)), -1)
            gone = np.cumsum(change[:-1]) > 0
            kept.append(data[~gone].tobytes())
            spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].any())
            counts.append((len(data), int(gone.sum()), spans))
        columns = [pa.array(c, pa.int64()) for c in zip(*counts)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *columns, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        )


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has written itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte that a repeated 200-byte string covers, in its own text or another.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are
    ignored.  Texts are compared as UTF-8 bytes, null as empty; matches stay
    inside one text, and all are judged on the input.  Returns ``doc_id,
    n_bytes, n_removed, n_spans`` and ``kept``, the remaining bytes, for every
    row.  They are binary, because a cut may split a character.  Ids may
    repeat or be null: each row is judged by its own text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # equal rows share a key, and as their texts are equal, their cuts too
    key = F.xxhash64("doc_id", "text")
    docs = docs.select("doc_id", "text")
    texts = docs.select(key.alias("doc_id"), "text")
    folder = run_dir(spark, "repeated-text")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        # shuffle files of finished jobs go when neither Python nor the JVM refers to them
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        return spark.read.parquet(f"{folder}/{name}")

    def sort_out(pieces: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """Pieces that are repeated entirely, and one of each content that may hold repeated windows."""
        contents = stored(
            pieces.groupBy("core", "content").agg(
                F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "windows", "before")).alias("piece")
            ),
            f"{name}-contents",
        )
        repeated = contents.where("copies > 1").select("core", "content")
        whole = stored(
            pieces.join(repeated, ["core", "content"]).select("doc_id", "start", "windows"), f"{name}-whole"
        )
        mixed = contents.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
        unclear = stored(contents.join(mixed, "core").select("piece.*"), f"{name}-unclear")
        remove_folder(spark, f"{folder}/{name}-contents")
        return whole, unclear

    whole_runs, unclear = sort_out(stored(texts.mapInArrow(_cut_runs, PIECES), "runs"), "runs")
    remove_folder(spark, f"{folder}/runs")
    unclear = unclear.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "before")).alias("runs"))
    blocks = stored(texts.join(unclear, "doc_id").mapInArrow(_cut_blocks, f"{PIECES}, hashes array<long>"), "blocks")
    whole_blocks, unclear = sort_out(blocks.drop("hashes"), "blocks")
    single = stored(
        blocks.join(unclear.select("doc_id", "start"), ["doc_id", "start"]).select(
            "doc_id", "start", F.posexplode("hashes").alias("at", "window")
        ),
        "single",
    )
    remove_folder(spark, f"{folder}/blocks")
    repeated = single.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    edges = stored(
        single.join(repeated, "window").select(
            "doc_id", (F.col("start") + F.col("at")).alias("start"), F.lit(1).cast("long").alias("windows")
        ),
        "edges",
    )

    cuts = (
        whole_runs.union(whole_blocks)
        .union(edges)
        .groupBy(F.col("doc_id").alias("key"))
        .agg(F.collect_list(F.struct("start", "windows")).alias("cuts"))
    )
    return docs.join(cuts, key == F.col("key"), "left").select("doc_id", "text", "cuts").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
