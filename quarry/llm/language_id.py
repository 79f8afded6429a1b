"""Identify the language of texts with a small byte convolutional network.

Filters of several widths slide over the raw UTF-8 bytes of fixed-length
windows; the strongest response of each filter in a window feeds a softmax over
the languages.  A document's scores are the mean over all its windows.  The
network is trained in numpy on a bounded sample of labelled text.

The input is one-hot, so a filter is a table of one weight for each byte value and place.
For prediction, tables of neighbouring places are added up for all byte pairs,
which leaves two look-ups for each position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow_text import text_bytes, text_slices
from quarry.llm.fitting import Adam, sample_rows
from quarry.session import ship_package

WINDOW = 192
WIDTHS = {2: 8, 3: 12, 4: 12}  # filters of each width
REACH = max(WIDTHS)
FILTERS = sum(WIDTHS.values())
UNDETERMINED = "und"


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into zero-padded windows that overlap by a filter's reach; each window's text index."""
    sizes = np.diff(offsets)
    counts = np.maximum(-(-(sizes - REACH + 1) // (WINDOW - REACH + 1)), sizes > 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[text] + number * (WINDOW - REACH + 1)
    at = start[:, None] + np.arange(WINDOW)
    inside = at < offsets[text + 1][:, None]
    return np.where(inside, data[np.where(inside, at, 0)], 0).astype(np.uint8), text


def softmax(values: np.ndarray) -> np.ndarray:
    e = np.exp(values - values.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class ByteNetwork:
    """``tables``: place x byte x filter; ``shift``: filter; ``out``: filter x language; ``bias``: language."""

    languages: list[str]
    tables: np.ndarray
    shift: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def pair_tables(self) -> list[np.ndarray]:
        first, second, third, fourth = self.tables
        return [(a[:, None] + b[None]).reshape(65536, -1) for a, b in ((first, second), (third, fourth))]

    def predict(self, windows: np.ndarray, pairs: list[np.ndarray]) -> np.ndarray:
        """Language probabilities of each window."""
        found = []
        for part in np.array_split(windows, len(windows) // 64 + 1):
            pair = part[:, :-1].astype(np.int32) << 8 | part[:, 1:]
            response = pairs[0][pair[:, :-2]]
            response += pairs[1][pair[:, 2:]]
            found.append(np.maximum(response.max(axis=1) + self.shift, 0))
        return softmax(np.concatenate(found) @ self.out + self.bias)


def train_network(texts: list[str], labels: list[str], *, epochs: int = 8, seed: int = 5) -> ByteNetwork:
    """Fit the network to labelled passages; every window of a passage is an example."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    windows, text = windows_of(*text_bytes(pa.array(texts, pa.string())))
    wanted = np.array([languages.index(x) for x in labels])[text]
    reach = np.repeat(list(WIDTHS), list(WIDTHS.values()))
    mask = (np.arange(REACH)[:, None, None] < reach).astype(np.float32)
    params = {
        "tables": rng.normal(0, 0.3, (REACH, 256, FILTERS)).astype(np.float32) * mask,
        "shift": np.zeros(FILTERS, dtype=np.float32),
        "out": rng.normal(0, 0.3, (FILTERS, len(languages))).astype(np.float32),
        "bias": np.zeros(len(languages), dtype=np.float32),
    }
    adam = Adam(params, rate=0.02)
    places, filters = WINDOW - REACH + 1, np.arange(FILTERS)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(windows)), len(windows) // 64 + 1):
            x, y, each = windows[rows], wanted[rows], np.arange(len(rows))[:, None]
            response = sum(params["tables"][k][x[:, k : k + places]] for k in range(REACH))
            at = response.argmax(axis=1)
            pooled = response[each, at, filters] + params["shift"]
            active = np.maximum(pooled, 0)
            error = softmax(active @ params["out"] + params["bias"])
            error[each[:, 0], y] -= 1
            error /= len(rows)
            back = (error @ params["out"].T) * (pooled > 0)
            # only the winning position of each filter learns
            tables = np.zeros_like(params["tables"])
            for k in range(REACH):
                np.add.at(tables[k], (x[each, at + k], filters[None]), back)
            adam.step(
                {"tables": tables * mask, "shift": back.sum(axis=0), "out": active.T @ error, "bias": error.sum(axis=0)}
            )
    return ByteNetwork(languages, **params)


def identify_language(docs: DataFrame, held_out: Column, *, sample: int = 6000) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` has ``doc_id``, ``text`` and ``lang``.  The network learns from one
    passage of each of at most ``sample`` documents that have a text and a
    language and for which ``held_out`` is false.  Returns ``doc_id, held_out,
    lang_pred, score`` for every row.  Null texts, texts without a letter, and
    all texts if there is nothing to learn from, are ``und`` with score 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    known = docs.where("not held_out and lang is not null and text is not null")
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - 2 * WINDOW, F.lit(1)))
    passage = F.substring("text", start.cast("int") + 1, F.lit(2 * WINDOW))
    chosen = sample_rows(known, F.col("doc_id"), sample).select(passage.alias("text"), "lang").collect()
    chosen = [r for r in chosen if r.text]
    columns = "doc_id long, held_out boolean, has_letter boolean, lang_pred string, score double"
    texts = docs.select("doc_id", "held_out", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"), "text")
    if not chosen:
        return texts.select("doc_id", "held_out", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    # a few hundred KB, whatever the corpus
    shared = spark.sparkContext.broadcast(train_network([r.text for r in chosen], [r.lang for r in chosen]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        pairs = network.pair_tables()
        for batch in text_slices(batches, 3):
            windows, text = windows_of(*text_bytes(batch.column(3)))
            total = np.zeros((batch.num_rows, len(network.languages)))
            if len(windows):
                np.add.at(total, text, network.predict(windows, pairs))
            share = total / np.maximum(np.bincount(text, minlength=batch.num_rows), 1)[:, None]
            best = share.argmax(axis=1)
            names = pa.array(network.languages).take(pa.array(best))
            score = np.clip(share[np.arange(len(best)), best], 0, 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], names, pa.array(score)], ["doc_id", "held_out", "has_letter", "lang_pred", "score"]
            )

    return texts.mapInArrow(predict, columns).select(
        "doc_id",
        "held_out",
        F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"),
    )
