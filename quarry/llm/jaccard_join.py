"""Join documents whose word shingles overlap by Jaccard similarity.

Each document is a set of hashed shingles.  A global order ranks all shingles;
two similar sets probably begin with the same shingle under it.  Candidates must
agree on the first shingle under ``ORDERS`` different orders at once, for at
least one of ``GROUPS`` independent groups of orders.  Intersecting the filters
keeps out documents that merely share a common passage.  Every candidate is then
verified on its full texts.

A pair at similarity s passes one group with probability s**ORDERS, so a pair at
0.8 escapes all groups with probability (1 - 0.8**6)**72, below 1e-9.

Documents with equal sets are represented by one of them.  Inside each candidate
group, documents are first compared with the group's most connected member, and
a large group of copies costs one comparison for each member.  Members that end up
in different components can still be similar, but only if they deviate from that
member in the same way; such pairs are found by the shingles it lacks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow_text import text_bytes, text_slices
from quarry.llm.text_hash import mix, shingle_sets
from quarry.operators.components import connected_components
from quarry.session import reliable_checkpoint, ship_package

ORDERS, GROUPS = 6, 72
_RANDOM = np.random.default_rng(98)
MASKS = _RANDOM.integers(0, 2**64, GROUPS * ORDERS, dtype=np.uint64)
FACTORS = _RANDOM.integers(0, 2**63, GROUPS * ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def order_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row per non-empty set: for each group, a hash of its first shingles under the group's orders."""
    tokens = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    signatures = np.empty((len(sets), GROUPS), dtype=np.uint64)
    for group in range(GROUPS):
        joined = np.full(len(sets), group + 1, dtype=np.uint64)
        for i in range(group * ORDERS, (group + 1) * ORDERS):
            joined = mix(joined + np.minimum.reduceat((tokens ^ MASKS[i]) * FACTORS[i], starts))
        signatures[:, group] = joined
    return signatures


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, 1):
        sets = shingle_sets(*text_bytes(batch.column(1)))
        full = [i for i, s in enumerate(sets) if len(s)]
        # two independent sums name the set: equal sets get equal names
        names = np.array([[s.sum(), mix(s).sum()] for s in sets], dtype=np.uint64).astype(np.int64)
        signatures: list = [None] * len(sets)
        if full:
            for i, row in zip(full, order_signatures([sets[i] for i in full]).view(np.int64)):
                signatures[i] = row
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch.column(0),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "name_1": pa.array(names[:, 0]),
                "name_2": pa.array(names[:, 1]),
                "signatures": pa.array(signatures, pa.list_(pa.int64())),
            }
        )


def _verify(threshold: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 3):
            left = shingle_sets(*text_bytes(batch.column(2)))
            right = shingle_sets(*text_bytes(batch.column(3)))
            linked = []
            for x, y in zip(left, right):
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(common > 0 and 100 * common >= threshold * (len(x) + len(y) - common))
            yield batch.filter(pa.array(linked, pa.bool_())).select([0, 1])

    return verify


def link_similar(docs: DataFrame, *, threshold: int = 80) -> DataFrame:
    """Group the documents that shared shingles connect.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.  Two
    documents are linked when their sets of lower-cased five-word shingles have
    a Jaccard similarity of at least ``threshold`` percent (70 or more, for the
    filter to be complete).  Returns ``doc_id, n_shingles, component_id`` for
    every row; ``component_id`` is the smallest id that links lead to.  Null
    and blank texts have no shingles and stay alone.  Rows that repeat an id
    count as one document with all their links.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sketches = reliable_checkpoint(
        docs.mapInArrow(
            _sketch, "doc_id long, n_shingles long, name_1 long, name_2 long, signatures array<long>"
        )
    )
    name = ["n_shingles", "name_1", "name_2"]
    full = sketches.where("n_shingles > 0")
    sets = full.groupBy(*name).agg(F.min("doc_id").alias("doc"))
    members = reliable_checkpoint(_shared_signatures(full.join(sets, name).where("doc_id = doc").select("doc", "signatures")))

    # each candidate group is compared with its member that meets most others
    reach = members.groupBy("doc").agg(F.sum("size").alias("reach"))
    ranked = members.join(reach, "doc")
    first = F.max_by(F.struct("doc", "reach"), F.struct("reach", -F.col("doc")))
    hubs = ranked.groupBy("signature").agg(first.alias("first"))
    hubs = reliable_checkpoint(hubs.select("signature", F.col("first.doc").alias("hub"), F.col("first.reach").alias("hub_reach")))
    spokes = members.join(hubs, "signature").where("doc != hub")
    near = reliable_checkpoint(_similar(spokes.select(F.col("hub").alias("a"), F.col("doc").alias("b")), docs, threshold))
    found = connected_components(near)

    # members still apart inside a group are paired only if they deviate alike from a common
    # reference; the hub that its group's hub has in its largest group serves many groups at once
    best = F.max_by("hub", F.struct("hub_reach", -F.col("hub")))
    references = members.join(hubs, "signature").groupBy("doc").agg(best.alias("reference"))
    placed = members.join(found, members.doc == found.node, "left").select(
        "signature", "doc", F.coalesce("component", "doc").alias("part")
    )
    split = placed.groupBy("signature").agg(F.countDistinct("part").alias("parts")).where("parts > 1")
    split = split.join(hubs, "signature").join(references.withColumnRenamed("doc", "hub"), "hub").select("signature", "reference")
    apart = reliable_checkpoint(
        placed.join(split, "signature").where("doc != reference").select("reference", "doc", "part").distinct()
    )
    able = _common_shingles(apart.select("doc").distinct(), docs).where(f"100 * common >= {threshold} * size")
    deviations = reliable_checkpoint(_deviations(apart.join(able.select("doc"), "doc", "left_semi"), docs))
    tested = spokes.select(F.least("hub", "doc").alias("a"), F.greatest("hub", "doc").alias("b"))
    rest = _deviating_alike(deviations, threshold).join(tested.distinct(), ["a", "b"], "left_anti")
    more = _similar(rest, docs, threshold)
    direct = deviations.where(_enough("shared", "reference_size + size", threshold)).select("reference", "doc")
    found = connected_components(near.union(more).union(direct))

    placed = sets.join(found, sets.doc == found.node, "left").select(
        *name, F.coalesce("component", "doc").alias("component_id")
    )
    return sketches.join(placed, name, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _shared_signatures(sets: DataFrame) -> DataFrame:
    """The signatures that at least two documents have: ``signature, doc, size`` of the group."""
    signed = sets.select("doc", F.explode("signatures").alias("signature"))
    shared = signed.groupBy("signature").agg(F.count("*").alias("size")).where("size > 1")
    return signed.join(shared, "signature")


def _common_shingles(chosen: DataFrame, docs: DataFrame) -> DataFrame:
    """For each chosen document, its shingles (``size``) and those that another chosen one has (``common``)."""

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            sets = [s.view(np.int64) for s in shingle_sets(*text_bytes(batch.column(1)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc", "shingles"])

    texts = docs.withColumnRenamed("doc_id", "doc").join(chosen, "doc").select("doc", "text")
    sets = reliable_checkpoint(texts.mapInArrow(list_shingles, "doc long, shingles array<long>"))
    own = (
        sets.select("doc", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc").alias("doc"), F.max("doc").alias("last"))
        .where("doc = last")
        .groupBy("doc")
        .agg(F.count("*").alias("own"))
    )
    sizes = sets.select("doc", F.size("shingles").alias("size")).groupBy("doc").agg(F.max("size").alias("size"))
    return sizes.join(own, "doc", "left").select("doc", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common"))


def _enough(common: str, sizes: str, threshold: int) -> str:
    """Whether sets with so many common shingles, and so many in both together, are similar."""
    return f"100 * ({common}) >= {threshold} * ({sizes} - ({common}))"


def _deviations(members: DataFrame, docs: DataFrame) -> DataFrame:
    """For each ``reference, doc, part``: both set sizes, the shingles they share, and those only ``doc`` has (``extra``)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 4):
            sizes, shared, extra = [], [], []
            references = shingle_sets(*text_bytes(batch.column(3)))
            for reference, own in zip(references, shingle_sets(*text_bytes(batch.column(4)))):
                only = np.setdiff1d(own, reference, assume_unique=True)
                sizes.append((len(reference), len(own)))
                shared.append(len(own) - len(only))
                extra.append(only.view(np.int64))
            reference_size, size = (pa.array(c, pa.int64()) for c in zip(*sizes))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], reference_size, size, pa.array(shared, pa.int64()), pa.array(extra, pa.list_(pa.int64()))],
                ["reference", "doc", "part", "reference_size", "size", "shared", "extra"],
            )

    texts = members.join(docs.select(F.col("doc_id").alias("doc"), "text"), "doc")
    texts = texts.join(docs.select(F.col("doc_id").alias("reference"), F.col("text").alias("reference_text")), "reference")
    return texts.select("reference", "doc", "part", "reference_text", "text").mapInArrow(
        compare, "reference long, doc long, part long, reference_size long, size long, shared long, extra array<long>"
    )


def _deviating_alike(deviations: DataFrame, threshold: int) -> DataFrame:
    """Pairs ``a, b`` from different parts that can be similar, given how each deviates from their reference.

    Two sets have in common at most what the one with less of the reference shares
    with it, plus the extra shingles that both have.  Sets similar to the reference
    are linked through it, so one of a pair is not; without a common extra shingle
    they can then only be similar if the other set is smaller than the reference.
    """
    facts = ["doc", "part", "size", "shared"]
    other = [F.col(c).alias(f"{c}_a") for c in facts]
    extra = deviations.select("reference", *facts, F.explode("extra").alias("shingle"))
    alike = (
        extra.select("reference", "shingle", *other)
        .join(extra, ["reference", "shingle"])
        .where("doc_a < doc and part_a != part")
        .groupBy("reference", "doc_a", "doc", "size_a", "size", "shared_a", "shared")
        .agg(F.count("*").alias("both"))
        .where(_enough("least(shared_a, shared) + both", "size_a + size", threshold))
    )
    far = deviations.where("not " + _enough("shared", "reference_size + size", threshold)).select("reference", *other)
    sizes = deviations.select("reference", "size").distinct()
    smaller = (
        far.join(sizes, "reference")
        .where(_enough("shared_a", "size_a + size", threshold))
        .join(deviations.select("reference", *facts), ["reference", "size"])
        .where("part_a != part and " + _enough("least(shared_a, shared)", "size_a + size", threshold))
    )
    pairs = alike.select("doc_a", "doc").union(smaller.select("doc_a", "doc"))
    return pairs.select(F.least("doc_a", "doc").alias("a"), F.greatest("doc_a", "doc").alias("b")).distinct()


def _similar(pairs: DataFrame, docs: DataFrame, threshold: int) -> DataFrame:
    """The pairs ``a, b`` whose texts are similar enough."""
    texts = pairs.distinct().join(docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    texts = texts.join(docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return texts.select("a", "b", "text_a", "text_b").mapInArrow(_verify(threshold), "a long, b long")
