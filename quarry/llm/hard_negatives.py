"""Mine hard negatives: rows of another label that are almost as near as true matches.

The rows lie in a tree of split points.  Each node deals its rows to the nearest
of its points, and each point keeps the range of its distances to the rows of
every sibling.  A search asks for scores inside a window, which is a ring
around the anchor: if the ring cannot meet one of a subtree's ranges, the subtree is
left out.  The remaining leaves are compared in full, so results are exact.

Scores are inner products.  One more coordinate gives all rows the same length,
which turns the order of scores into an order of distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint, ship_package

WAYS, BLOCK_ROWS, BATCH_ANCHORS = 8, 2048, 512
#: most levels of the tree, and rows from which its points are chosen; both bound what is sent to tasks
MOST_LEVELS, SAMPLE_ROWS = 4, 8000
BLOCKS = "leaf long, ids array<long>, labels array<long>, vectors array<double>, near array<double>, far array<double>"
VISITS = "leaf long, anchor_ids array<long>, anchor_labels array<long>, anchors array<double>, lows array<double>, highs array<double>"
HITS = "anchor_id long, window int, vec_id long, score long"


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(axis=1)[:, None] + (points * points).sum(axis=1) - 2 * x @ points.T
    return np.sqrt(np.maximum(squares, 0))


def spread_points(x: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` different rows, each the farthest from those before it."""
    chosen = [0]
    gap = distances(x, x[:1])[:, 0]
    while len(chosen) < min(n, len(x)) and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(x, x[chosen[-1:]])[:, 0])
        gap[chosen] = 0
    return x[chosen]


class SplitTree:
    """Split points by level and node; the children of node ``n`` are ``n * WAYS`` and following."""

    def __init__(self, sample: np.ndarray, levels: int, longest: float):
        self.longest = longest  # the largest squared length of a row
        self.points: list[dict[int, np.ndarray]] = []
        self.ranges: list[dict[int, tuple[np.ndarray, np.ndarray]]] = [{} for _ in range(levels)]
        groups = {0: self.lift(sample)}
        for _ in range(levels):
            self.points.append({node: spread_points(rows, WAYS) for node, rows in groups.items()})
            below = {}
            for node, rows in groups.items():
                side = distances(rows, self.points[-1][node]).argmin(axis=1)
                below |= {node * WAYS + int(c): rows[side == c] for c in np.unique(side)}
            groups = below

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Add the coordinate that gives every row the same length."""
        rest = np.maximum(self.longest - (vectors * vectors).sum(axis=1, keepdims=True), 0)
        return np.hstack([vectors, np.sqrt(rest)])

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf of each row, and its distances to the points of each node on the way there."""
        x, node = self.lift(vectors), np.zeros(len(vectors), dtype=np.int64)
        seen = np.full((len(x), len(self.points), WAYS), np.nan)
        for level, points in enumerate(self.points):
            for n in np.unique(node):
                rows = np.flatnonzero(node == n)
                # a node without sampled rows has no points of its own and passes all rows on
                gaps = distances(x[rows], points[n]) if n in points else np.zeros((len(rows), 0))
                seen[rows, level, : gaps.shape[1]] = gaps
                node[rows] = n * WAYS + (gaps.argmin(axis=1) if gaps.shape[1] else 0)
        return node, seen

    def learn_ranges(self, leaf: int, near: np.ndarray, far: np.ndarray) -> None:
        """Widen the ranges of every subtree that holds ``leaf`` by the distances of its rows."""
        shape = (len(self.points), WAYS)
        for level, (low, high) in enumerate(zip(near.reshape(shape), far.reshape(shape))):
            child = leaf // WAYS ** (len(self.points) - 1 - level)
            old = self.ranges[level].get(child, (low, high))
            self.ranges[level][child] = np.fmin(old[0], low), np.fmax(old[1], high)

    def reach(self, anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The leaves that may hold scores from ``lows`` to ``highs``, with the anchors that need each."""
        length = (anchors * anchors).sum(axis=1)
        slack = 1e-6 * (np.sqrt(self.longest) + np.sqrt(length)) + 1e-9
        ring = lambda score: np.sqrt(np.maximum(length + self.longest - 2 * score, 0))
        inner, outer = ring(highs) - slack, ring(lows) + slack
        x = np.hstack([anchors, np.zeros((len(anchors), 1))])
        alive = {0: np.flatnonzero(lows <= highs)}
        for points, ranges in zip(self.points, self.ranges):
            below = {}
            for child, (near, far) in ranges.items():
                rows = alive.get(child // WAYS, np.empty(0, dtype=np.int64))
                if len(rows) and child // WAYS in points:
                    at = points[child // WAYS]
                    gaps, near, far = distances(x[rows], at), near[: len(at)], far[: len(at)]
                    meets = np.maximum(near - gaps, gaps - far) <= outer[rows, None]
                    rows = rows[(meets & (gaps + far >= inner[rows, None])).all(axis=1)]
                if len(rows):
                    below[child] = rows
            alive = below
        yield from alive.items()


def _matrix(values: pa.Array, rows: int) -> np.ndarray:
    return np.asarray(values.flatten() if isinstance(values, pa.ListArray) else values.values).reshape(rows, -1)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


def _schema(**types: pa.DataType) -> pa.Schema:
    return pa.schema(list(types.items()))


LONGS, DOUBLES = pa.list_(pa.int64()), pa.list_(pa.float64())
BLOCK_FIELDS = _schema(leaf=pa.int64(), ids=LONGS, labels=LONGS, vectors=DOUBLES, near=DOUBLES, far=DOUBLES)
VISIT_FIELDS = _schema(leaf=pa.int64(), anchor_ids=LONGS, anchor_labels=LONGS, anchors=DOUBLES, lows=DOUBLES, highs=DOUBLES)
HIT_FIELDS = _schema(anchor_id=pa.int64(), window=pa.int32(), vec_id=pa.int64(), score=pa.int64())


def best_in_block(anchors: tuple, block: tuple, lows: np.ndarray, highs: np.ndarray, alike: bool, k: int) -> Iterator[tuple]:
    """The ``k`` best rows of a block for each anchor and window: ``anchor_id, window, vec_id, score``."""
    (anchor_ids, anchor_labels, queries), (ids, labels, vectors) = anchors, block
    scores = queries @ vectors.T
    fits = ((anchor_labels[:, None] == labels) == alike) & (anchor_ids[:, None] != ids)
    for window in range(lows.shape[1]):
        found = fits & (scores >= lows[:, window, None]) & (scores <= highs[:, window, None])
        if len(ids) > k:
            kept = np.where(found, scores, -np.inf)
            found &= kept >= np.partition(kept, -k, axis=1)[:, -k, None]
        a, b = np.nonzero(found)
        order = np.lexsort((ids[b], -scores[a, b], a))
        a, b = a[order], b[order]
        first = np.arange(len(a)) - np.searchsorted(a, a) < k
        a, b = a[first], b[first]
        yield from zip(anchor_ids[a].tolist(), [window] * len(a), ids[b].tolist(), scores[a, b].astype(np.int64).tolist())


class VectorIndex:
    """All rows in leaves of a :class:`SplitTree`, packed into blocks of bounded size."""

    def __init__(self, rows: DataFrame, total: int, longest: float):
        spark, levels = rows.sparkSession, 1
        while levels < MOST_LEVELS and WAYS**levels * BLOCK_ROWS < total:
            levels += 1
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").collect()
        tree = SplitTree(np.array([r.vector for r in sample]), levels, longest)
        shared = spark.sparkContext.broadcast(tree)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    leaf, _ = shared.value.place(_matrix(batch["vector"], batch.num_rows))
                    yield batch.append_column("leaf", pa.array(leaf))

        def pack(table: pa.Table) -> pa.Table:
            batch = table.combine_chunks().to_batches()[0]
            vectors = _matrix(batch["vector"], batch.num_rows)
            leaf, seen = shared.value.place(vectors)
            near, far = seen.min(axis=0).ravel(), seen.max(axis=0).ravel()
            row = (int(leaf[0]), batch["vec_id"].to_numpy(), batch["label"].to_numpy(), vectors.ravel(), near, far)
            return pa.Table.from_batches([_batch([row], BLOCK_FIELDS)])

        placed = reliable_checkpoint(rows.mapInArrow(place, "vec_id long, label long, vector array<double>, leaf long"))
        sizes = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))  # WAYS ** MOST_LEVELS rows at most
        dealt = placed.join(F.broadcast(sizes), "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
        self.blocks = reliable_checkpoint(dealt.groupBy("leaf", "block").applyInArrow(pack, BLOCKS))

        ranges = self.blocks.select("leaf", F.posexplode(F.arrays_zip("near", "far")).alias("at", "gap")).groupBy("leaf", "at")
        ranges = ranges.agg(F.min("gap.near").alias("near"), F.max("gap.far").alias("far")).groupBy("leaf")
        for r in ranges.agg(F.array_sort(F.collect_list(F.struct("at", "near", "far"))).alias("gaps")).collect():
            tree.learn_ranges(r.leaf, np.array([g.near for g in r.gaps]), np.array([g.far for g in r.gaps]))
        self.tree = spark.sparkContext.broadcast(tree)

    def _visit(self, anchors: DataFrame, alike: bool, k: int, home: bool) -> DataFrame:
        """Compare anchors with the leaf that they lie in, or with all others that they may need."""
        shared = self.tree

        def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for start in range(0, whole.num_rows, BATCH_ANCHORS):
                    batch = whole.slice(start, BATCH_ANCHORS)
                    n, tree = batch.num_rows, shared.value
                    ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
                    vectors, lows, highs = (_matrix(batch[c], n) for c in ("vector", "lows", "highs"))
                    own, _ = tree.place(vectors)
                    if home:
                        visits = [(leaf, np.flatnonzero(own == leaf)) for leaf in np.unique(own)]
                    else:
                        visits = [(leaf, rows[own[rows] != leaf]) for leaf, rows in tree.reach(vectors, lows.min(axis=1), highs.max(axis=1))]
                    for leaf, rows in visits:
                        if len(rows):
                            yield _batch([(int(leaf), ids[rows], labels[rows], *(m[rows].ravel() for m in (vectors, lows, highs)))], VISIT_FIELDS)

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(batch.num_rows):
                    get = lambda name: np.asarray(batch[name][at].values)
                    ids, anchor_ids = get("ids"), get("anchor_ids")
                    block = ids, get("labels"), get("vectors").reshape(len(ids), -1)
                    asked = anchor_ids, get("anchor_labels"), get("anchors").reshape(len(anchor_ids), -1)
                    lows, highs = (get(c).reshape(len(anchor_ids), -1) for c in ("lows", "highs"))
                    yield _batch(list(best_in_block(asked, block, lows, highs, alike, k)), HIT_FIELDS)

        visits = anchors.select("vec_id", "label", "vector", "lows", "highs").mapInArrow(plan, VISITS)
        return visits.join(self.blocks.drop("near", "far"), "leaf").mapInArrow(compare, HITS)

    def search(self, anchors: DataFrame, *, alike: bool, k: int) -> DataFrame:
        """The ``k`` best rows for each anchor and window, of the same label or of others.

        ``anchors`` has ``vec_id, label, vector`` and, for each window, an entry in
        ``lows`` and ``highs``.  What an anchor's own leaf holds narrows the search in the others.
        Returns ``anchor_id, window, vec_id, score, rank``.
        """
        best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
        rank = lambda hits: hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        first = reliable_checkpoint(rank(self._visit(anchors, alike, k, home=True)))
        bound = first.where(F.col("rank") == k).groupBy(F.col("anchor_id").alias("vec_id")).agg(
            F.map_from_entries(F.collect_list(F.struct("window", F.col("score").cast("double")))).alias("bound")
        )
        raised = F.transform("lows", lambda low, at: F.greatest(low, F.coalesce(F.try_element_at("bound", at), low)))
        narrowed = anchors.join(bound, "vec_id", "left").withColumn("lows", raised)
        return rank(first.drop("rank").unionByName(self._visit(narrowed, alike, k, home=False)))


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, label: Column | None = None, *, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the best rows of other labels.

    ``vectors`` has ``vec_id``, ``embedding`` (array of numbers) and ``label`` (integer;
    the column ``label`` unless another is given).  Components count as
    ``floor(256 * x)``; a score is the inner product of two rows.  Rows without an id, a label or a
    vector, or with a null or non-finite component, take no part, nor do those of an
    unusual length.  Of rows that share an id, the least by label, then vector, counts.

    A negative scores at most as high as the positive, and at least
    ``least_percent`` of that.  Higher scores come first, then smaller ids.  Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``; pairs without
    negatives have no rows.  Scores are exact while squared lengths stay below 2**53.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))  # NaN counts as above infinity
    label = F.col("label") if label is None else label
    known = vectors.select("vec_id", label.cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    known = known.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", finite) & (F.size("vector") > 0))
    scaled = F.transform("vector", lambda x: F.floor(x * 256).cast("double")).alias("vector")
    rows = known.groupBy("vec_id").agg(F.min(F.struct("label", scaled)).alias("row")).select("vec_id", "row.*")
    rows = reliable_checkpoint(rows)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    kinds = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows"), F.max(length).alias("longest"))
    usual = kinds.orderBy(F.desc("rows"), "size").first()
    if usual is None:
        names = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return spark.createDataFrame([], names)
    rows = rows.where(F.size("vector") == usual["size"])
    index = VectorIndex(rows, usual["rows"], usual["longest"])

    anchors = rows.where(is_anchor)
    whole = anchors.withColumns({"lows": F.array(F.lit(float("-inf"))), "highs": F.array(F.lit(float("inf")))})
    near = reliable_checkpoint(index.search(whole, alike=True, k=positives))

    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("near"))
    at = F.sequence(F.lit(0), F.lit(positives - 1))
    score = lambda i: F.get("near", i)["score"]
    asked = anchors.join(windows, "vec_id").withColumns(
        {
            # an anchor with fewer positives has empty windows for the rest
            "lows": F.transform(at, lambda i: F.coalesce(score(i) * least_percent / 100, F.lit(float("inf")))),
            "highs": F.transform(at, lambda i: F.coalesce(score(i).cast("double"), F.lit(float("-inf")))),
        }
    )
    hard = index.search(asked.drop("near"), alike=False, k=negatives)
    pairs = near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(pairs, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
