"""Nearest neighbours by cosine through multi-index hashing.

Vectors are rotated so that the signs of their components keep as much of the
distances as possible, which gives a binary code for each.  Codes are cut into
substrings, and every substring has an index of its own.  If two codes differ
in at most ``radius`` bits, then at least one of their ``m`` substrings differs in at
most ``radius // m``; probing all substrings that near finds every such code.
The vectors found are ranked by their exact cosine.

The query set meets the table in blocks of bounded size, each with its own index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.fitting import sample_rows
from quarry.session import reliable_checkpoint, ship_package

BITS = 8  # of a substring
BLOCK_ROWS, BLOCK_QUERIES = 2048, 4096
FLIPS = np.bitwise_count(np.arange(256, dtype=np.uint8))


@dataclass
class SignCode:
    """A learned rotation, and the Hamming radius that holds nearly all true neighbours."""

    center: np.ndarray
    rotation: np.ndarray
    radius: int = 0

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One byte for each substring of a code."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.packbits((unit - self.center) @ self.rotation > 0, axis=1)


def learn_code(vectors: np.ndarray, k: int, *, rounds: int = 30, share: float = 0.995, seed: int = 11) -> SignCode:
    """Turn principal axes until the signs fit best, then measure the radius on the sample.

    The radius covers ``share`` of the ``k`` nearest neighbours inside the sample.
    Neighbours in the whole table are nearer than those, so it misses fewer.
    """
    rng = np.random.default_rng(seed)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    center = unit.mean(axis=0)
    axes = np.linalg.svd((unit - center).T @ (unit - center))[0]
    projected = (unit - center) @ axes
    turn = np.linalg.qr(rng.normal(size=(len(axes), len(axes))))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
        turn = (left @ right).T
    code = SignCode(center, axes @ turn)
    codes = code.encode(vectors)
    tried = rng.permutation(len(unit))[:500]
    near = np.argsort(-(unit[tried] @ unit.T), axis=1)[:, 1 : k + 1]
    flips = FLIPS[codes[tried][:, None] ^ codes[near]].sum(axis=2, dtype=np.int64)
    code.radius = int(np.quantile(flips, share)) + 1 if flips.size else codes.shape[1] * 8
    return code


class MultiIndex:
    """The codes of one block, indexed by each of their substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(c, kind="stable") for c in codes.T]
        self.starts = [np.searchsorted(c[o], np.arange(257)) for c, o in zip(codes.T, self.order)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most ``radius`` bits."""
        probes = np.flatnonzero(FLIPS <= radius // len(code))
        found = np.zeros(len(self.codes), dtype=bool)
        for value, order, starts in zip(code, self.order, self.starts):
            for bucket in probes ^ value:
                found[order[starts[bucket] : starts[bucket + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[FLIPS[self.codes[rows] ^ code].sum(axis=1, dtype=np.int64) <= radius]


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(table.num_rows, -1)


def nearest(vectors: DataFrame, is_query: Column, *, k: int = 5, sample: int = 8000) -> DataFrame:
    """The ``k`` nearest other rows of each query row.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of numbers).  Rows
    with a null id or vector, a null or non-finite component, only zeros, or an
    unusual length take no part.  The rotation is learned from at most
    ``sample`` rows; all rows are indexed.  Returns ``query_id, rank, vec_id,
    score``, nearest first, equal scores by smaller id; a query has fewer
    than ``k`` rows only if there are no more vectors.  Repeated rows of a
    query's own id are not its neighbours.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    number = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))  # NaN counts as above infinity
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", number) & F.exists("vector", lambda x: x != 0)
    )
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], result)
    usable = reliable_checkpoint(usable.where(F.size("vector") == sizes["size"]))
    queries = usable.where(is_query)
    chosen = sample_rows(usable, F.col("vec_id"), sample).collect()
    if not chosen:
        chosen = usable.limit(sample).collect()
    chosen.sort(key=lambda r: (r.vec_id, r.vector))
    shared = spark.sparkContext.broadcast(learn_code(np.array([r.vector for r in chosen]), k))  # one small matrix

    n_blocks = usable.count() // BLOCK_ROWS + 1
    n_groups = queries.count() // BLOCK_QUERIES + 1
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = usable.withColumn("block", own(n_blocks)).withColumn("part", each(n_groups))
    asked = queries.withColumn("part", own(n_groups)).withColumn("block", each(n_blocks))

    def search(asked_rows: pa.Table, block_rows: pa.Table) -> pa.Table:
        found = []
        if asked_rows.num_rows and block_rows.num_rows:
            (query_ids, queries), (ids, matrix) = _matrix(asked_rows), _matrix(block_rows)
            code, norms = shared.value, np.linalg.norm(matrix, axis=1)
            index = MultiIndex(code.encode(matrix))
            for query_id, query, bits in zip(query_ids, queries, code.encode(queries)):
                near = index.within(bits, code.radius)
                near = near[ids[near] != query_id]
                if len(near) < k:  # too few in the radius: look at the whole block
                    near = np.flatnonzero(ids != query_id)
                score = matrix[near] @ query / (norms[near] * np.linalg.norm(query))
                best = np.lexsort((ids[near], -score))[:k]
                found.extend(zip([int(query_id)] * len(best), ids[near][best].tolist(), score[best].tolist()))
        names, types = ("query_id", "vec_id", "score"), (pa.int64(), pa.int64(), pa.float64())
        columns = zip(*found) if found else ((), (), ())
        return pa.table({n: pa.array(c, t) for n, c, t in zip(names, columns, types)})

    found = (
        asked.groupBy("block", "part")
        .cogroup(rows.groupBy("block", "part"))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    # k rows from each block at most
    best = found.groupBy("query_id").agg(
        F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k).alias("near")
    )
    ranked = best.select("query_id", F.posexplode("near").alias("at", "hit"))
    return ranked.select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score")
    )
