"""A Merkle tree over a dataset: one root that vouches for every row, and a proof for each.

The rows of each source are the leaves of a tree, and the roots of those trees
are the leaves of a last one.  A tree is cut into superblocks of ``16 ** 3``
neighbouring leaves.  Each is reduced to one node on its own; these nodes are the
leaves of the next layer, until one is left.  On the way back, every
superblock meets the nodes it needs from outside in a cogroup, where it
rebuilds its own part, completes the proofs of its leaves and folds them up
to the root.  So no task holds more than a superblock, whatever the size of a source.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint, ship_package

RUN = 16
LEVELS = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODES = "tree string, at long, size long, node string"
#: ``sides`` holds the hashes left and right of a node in its run, two strings for each level
WAYS = "tree string, at long, subroot string, root string, sides array<string>"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def record_hash(*fields: Column) -> Column:
    """The hash of one row: each field as ``length:value``, or ``-`` if it is null."""
    strings = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(s), F.lit(":"), s), F.lit("-")) for s in strings]), 256)


def reduce_runs(nodes: list[str], levels: int | None) -> list[list[str]]:
    """The nodes of each level, from ``nodes`` up: ``levels`` more, or until one node remains."""
    steps = [nodes]
    while len(steps) <= levels if levels is not None else len(steps[-1]) > 1:
        below = steps[-1]
        steps.append([sha256("".join(below[i : i + RUN])) for i in range(0, len(below), RUN)])
    return steps


def sides(steps: list[list[str]], leaf: int) -> list[str]:
    """What stands left and right of a leaf's ancestors in their runs, joined, level by level."""
    found = []
    for level in steps[:-1]:
        start = leaf - leaf % RUN
        found += ["".join(level[start:leaf]), "".join(level[leaf + 1 : start + RUN])]
        leaf //= RUN
    return found


def fold(node: str, beside: list[str]) -> str:
    """The root that follows from a node and what stands beside its ancestors."""
    for left, right in zip(beside[::2], beside[1::2]):
        node = sha256(left + node + right)
    return node


def number_in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, the place of a row in its ``tree`` from 0, and ``size``, the rows of that tree.

    Rows are sorted in ranges, and only the number of rows of each range and tree is
    summed up, so a tree may spread over any number of tasks.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = reliable_checkpoint(ranges.withColumn("place", F.monotonically_increasing_id()))
    placed = placed.withColumn("range", F.shiftright("place", 33))
    parts = placed.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "tree",
        "range",
        (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(whole).alias("size"),
    )
    return placed.join(offsets, ["tree", "range"]).withColumn("at", F.col("place") + F.col("shift")).drop("place", "range", "shift")


def _levels(size: int, levels: int) -> int | None:
    """Levels to reduce inside a superblock: all of them if the tree has no other superblock."""
    return levels if size > RUN**levels else None


def _blocks(rows: DataFrame, levels: int):
    return rows.groupBy("tree", F.floor(F.col("at") / RUN**levels).alias("block"))


def summits(nodes: DataFrame, levels: int) -> DataFrame:
    """The top node of each superblock, as the leaves of the next layer."""
    width = RUN**levels

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block, size = block.sort_values("at"), int(block["size"].iloc[0])
        node = reduce_runs(block["node"].tolist(), _levels(size, levels))[-1][0]
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "at": block["at"].iloc[0] // width, "size": -(-size // width), "node": node})

    return _blocks(nodes.select("tree", "at", "size", "node"), levels).applyInPandas(top, NODES)


def exchange(nodes: DataFrame, outer: DataFrame, levels: int, finish: Callable, schema: str) -> DataFrame:
    """Bring each superblock together with what lies outside it, and ``finish`` its leaves.

    ``outer`` has a superblock's own way to the root, by ``tree`` and ``at``.
    ``finish(leaves, sides, outer)`` gets its leaves in order and what stands beside
    each, all the way up.
    """

    def join(block: pd.DataFrame, way: pd.DataFrame) -> pd.DataFrame:
        block, way = block.sort_values("at").reset_index(drop=True), way.iloc[0]
        steps, beyond = reduce_runs(block["node"].tolist(), _levels(int(block["size"].iloc[0]), levels)), list(way["sides"])
        return finish(block, [sides(steps, i) + beyond for i in range(len(block))], way)

    above = outer.groupBy("tree", F.col("at").alias("block"))
    return _blocks(nodes, levels).cogroup(above).applyInPandas(join, schema)


def build_layers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and the layers above it; the last has one node for each tree."""
    layers, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1 or len(layers) == 1:
        layers.append(reliable_checkpoint(summits(layers[-1], levels)))
        largest = -(-largest // RUN**levels)
    return layers


def _way(block: pd.DataFrame, beside: list[list[str]], outer: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        {"tree": block["tree"], "at": block["at"], "subroot": outer["subroot"], "root": outer["root"], "sides": beside}
    )


def descend(layers: list[DataFrame], outer: DataFrame, levels: int) -> DataFrame:
    """The way to the root from the nodes of the second layer, given that of the last."""
    for nodes in layers[-2:0:-1]:
        outer = exchange(nodes, outer, levels, _way, WAYS)
    return outer


def _proof(block: pd.DataFrame, beside: list[list[str]], outer: pd.Series) -> pd.DataFrame:
    folded = [fold(leaf, b) for leaf, b in zip(block["claimed"], beside)]
    return pd.DataFrame(
        {
            "doc_id": block["doc_id"],
            "leaf": block["node"],
            "subroot": outer["subroot"],
            "root": outer["root"],
            "proof_sha256": [sha256("".join(b)) for b in beside],
            "folded_root": folded,
            "verified": [f == outer["root"] for f in folded],
        }
    )


def build_manifest(docs: DataFrame, claimed_text: Column | None = None, *, levels: int = LEVELS) -> DataFrame:
    """Hash every row into one tree and check a claimed version of each against it.

    ``docs`` has ``doc_id, source, lang, n_chars, text``; other columns are ignored,
    and nulls are hashed as such.  The leaves of a source are ordered by ``doc_id``,
    a null id first and repeated ids by their hash.  In each tree, runs of 16 nodes
    become one until one is left; the roots of the sources, in the order of their
    names (null first), are joined likewise.

    ``claimed_text`` is the text that a row is claimed to have, its own by default.
    Returns one row for each input row: ``doc_id, leaf, subroot`` (of the source),
    ``root``, ``proof_sha256`` (hash of the nodes beside its ancestors), ``folded_root``
    (the root that follows from the claimed row and these nodes) and ``verified``
    (whether that is ``root``).  An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    claimed = F.col("text") if claimed_text is None else claimed_text
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),  # sorts a missing source first
        F.col("doc_id").cast("long").alias("doc_id"),
        record_hash(*map(F.col, FIELDS)).alias("node"),
        record_hash(*map(F.col, FIELDS[:-1]), claimed).alias("claimed"),
    )
    leaves = reliable_checkpoint(number_in_order(reliable_checkpoint(leaves), ["doc_id", "node"]))
    layers = build_layers(leaves, levels)

    sources = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node")
    sources = reliable_checkpoint(number_in_order(sources, ["source"]))
    upper = build_layers(sources, levels)
    nothing = F.array().cast("array<string>").alias("sides")
    root = upper[-1].select("tree", "at", F.col("node").alias("subroot"), F.col("node").alias("root"), nothing)

    def name(block: pd.DataFrame, beside: list[list[str]], outer: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"tree": block["source"], "at": 0, "subroot": block["node"], "root": outer["root"], "sides": beside})

    subroots = exchange(sources, descend(upper, root, levels), levels, name, WAYS)
    return exchange(
        leaves,
        descend(layers, subroots, levels),
        levels,
        _proof,
        "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
    )
