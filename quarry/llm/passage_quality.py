"""Score document quality with attention over passages.

Only whole documents are labelled, but often one passage gives them away.  Each
text is cut into passages, each passage is described by its mix of characters
and repeated words, and a gated attention layer learns from the document labels
how much every passage counts.  The weighted sum of the encoded passages is
what the classifier sees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow_text import text_bytes, text_slices
from quarry.llm.fitting import Adam, sample_rows
from quarry.llm.text_hash import word_hashes
from quarry.session import ship_package

PASSAGE = 400  # bytes
HIDDEN = 16
# classes of bytes whose shares describe a passage
CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".", ",;:", "!", "?", "|", "#*", "$%&", "<>{}[]\\/=_")
BYTE_CLASS = np.full(256, len(CLASSES), dtype=np.int64)
for _number, _members in enumerate(CLASSES):
    BYTE_CLASS[[ord(c) for c in _members]] = _number
BYTE_CLASS[128:] = len(CLASSES) + 1
SHARES = len(CLASSES) + 2
FEATURES = SHARES + 3


def describe_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the passages of each text; an empty text has one empty passage."""
    sizes = np.diff(offsets)
    counts = np.maximum(-(-sizes // PASSAGE), 1)
    text = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    bounds = np.append(offsets[text] + number * PASSAGE, offsets[-1])
    length = np.diff(bounds)
    passage = np.repeat(np.arange(len(text)), length)
    shares = np.bincount(passage * SHARES + BYTE_CLASS[data], minlength=len(text) * SHARES).reshape(-1, SHARES)
    words, first = word_hashes(data, bounds)
    n_words = np.diff(first)
    owner = np.repeat(np.arange(len(text)), n_words)
    again = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    repeated = np.bincount(owner[1:][again], minlength=len(text))
    features = np.concatenate(
        [
            np.sqrt(shares / np.maximum(length, 1)[:, None]),
            np.sqrt(repeated / np.maximum(n_words, 1))[:, None],
            (n_words * 5 / np.maximum(length, 1))[:, None],
            (length / PASSAGE)[:, None],
        ],
        axis=1,
    )
    return features.astype(np.float32), counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Gated attention over the passages of a document, and a logistic output."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        self.params = {
            "encode": draw(FEATURES + 1, HIDDEN), "value": draw(HIDDEN, HIDDEN), "gate": draw(HIDDEN, HIDDEN),
            "weigh": draw(HIDDEN), "out": draw(HIDDEN), "bias": np.zeros(1),
        }
        self.mean, self.spread = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, features: np.ndarray, counts: np.ndarray):
        p, starts = self.params, np.cumsum(counts) - counts
        x = np.concatenate([(features - self.mean) / self.spread, np.ones((len(features), 1))], axis=1)
        h = np.tanh(x @ p["encode"])
        value, gate = np.tanh(h @ p["value"]), _sigmoid(h @ p["gate"])
        raw = (value * gate) @ p["weigh"]
        e = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), counts))
        attention = e / np.repeat(np.add.reduceat(e, starts), counts)
        document = np.add.reduceat(attention[:, None] * h, starts)
        return x, h, value, gate, attention, document, _sigmoid(document @ p["out"] + p["bias"])

    def score(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self._forward(features, counts)[-1]

    def fit(self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 400) -> AttentionModel:
        self.mean, self.spread = features.mean(axis=0), features.std(axis=0) + 0.01
        p, starts = self.params, np.cumsum(counts) - counts
        adam = Adam(p, rate=0.02)
        for _ in range(steps):
            x, h, value, gate, attention, document, score = self._forward(features, counts)
            error = (score - labels) / len(labels)
            back = np.repeat(error[:, None] * p["out"], counts, axis=0)
            pull = (back * h).sum(axis=1)
            pull = attention * (pull - np.repeat(np.add.reduceat(attention * pull, starts), counts))
            inner = pull[:, None] * p["weigh"]
            to_value, to_gate = inner * gate * (1 - value**2), inner * value * gate * (1 - gate)
            to_h = attention[:, None] * back + to_value @ p["value"].T + to_gate @ p["gate"].T
            adam.step(
                {
                    "encode": x.T @ (to_h * (1 - h**2)) + 1e-4 * p["encode"],
                    "value": h.T @ to_value, "gate": h.T @ to_gate, "weigh": (value * gate).T @ pull,
                    "out": document.T @ error + 1e-4 * p["out"], "bias": np.array([error.sum()]),
                }
            )
        return self


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, *, sample: int = 4000, threshold: float = 0.3) -> DataFrame:
    """Score every whole text for quality.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1; null labels are ignored, repeated ones averaged and
    rounded up).  The model learns from at most ``sample`` labelled documents
    for which ``held_out`` is false.  Returns ``doc_id, held_out, score,
    predicted`` for every row; null and empty texts are scored alike.  Without
    any label all scores are 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    marked = labels.where("quality is not null").groupBy("doc_id").agg(F.ceil(F.avg("quality")).cast("int").alias("quality"))
    marked = marked.withColumn("held_out", F.coalesce(held_out, F.lit(False))).where("not held_out").drop("held_out")
    chosen = sample_rows(marked, F.col("doc_id"), sample)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            features, counts = describe_passages(*text_bytes(batch.column(1)))
            packed = [f.tobytes() for f in np.split(features, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["quality", "features"])

    known = docs.join(F.broadcast(chosen), "doc_id").select("quality", "text")  # at most ``sample`` rows
    examples = known.mapInArrow(describe, "quality int, features binary").collect()
    examples.sort(key=lambda r: (r.quality, r.features))
    model = AttentionModel()
    if examples:
        features = [np.frombuffer(r.features, dtype=np.float32).reshape(-1, FEATURES) for r in examples]
        model.fit(np.concatenate(features), np.array([len(f) for f in features]), np.array([r.quality for r in examples]))
    else:
        model.params["out"][:] = 0
    shared = spark.sparkContext.broadcast(model)  # a few KB

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2):
            scores = shared.value.score(*describe_passages(*text_bytes(batch.column(2))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(scores)], ["doc_id", "held_out", "score"])

    scored = docs.mapInArrow(score, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
