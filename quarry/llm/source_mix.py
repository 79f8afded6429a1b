"""Mix overlapping document sources to target sizes.

A document may belong to several sources at once.  Documents are aggregated by
membership pattern (the exact set of sources they belong to), and a min-cost
flow routes each pattern's words to the quotas of its sources.  Repeating a
document costs more with every copy, so no pattern is repeated while another
one could still fill the quota with fresh text.  Inside a pattern, documents
are chosen in a seeded random order until the routed amount is reached.

Only one row per pattern reaches the driver.  Sources are named by the caller
together with their weights, so there are few patterns however large the corpus.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: dict, weights: dict, total: float, max_copies: float) -> dict:
    """Share ``total`` by weight; no source gets over ``max_copies`` times its size.

    What a capped source cannot take is shared again among the others, until
    nobody is above the cap.  If every source is capped, the rest is dropped.
    """
    targets, open_sources, left = {}, set(sizes), float(total)
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        if weight <= 0:
            return targets | dict.fromkeys(open_sources, 0.0)
        share = {s: left * weights[s] / weight for s in open_sources}
        full = {s for s in open_sources if share[s] > max_copies * sizes[s]}
        if not full:
            return targets | share
        for s in full:
            targets[s] = float(max_copies * sizes[s])
        left = total - sum(targets.values())
        open_sources -= full
    return targets


def route_patterns(sizes: dict, members: dict, quotas: dict, max_copies: int) -> dict:
    """Min-cost flow from membership patterns to source quotas.

    ``sizes`` and ``members`` are keyed by pattern, ``quotas`` by source, all in
    whole words.  The cost of a routed word is the number of earlier copies of
    its document.  That cost lies only on the edge that enters a pattern, so
    copies are opened one level at a time and each level is routed to its
    maximum along augmenting paths before the next opens.  Returns the words
    taken from each pattern.
    """
    flow = defaultdict(lambda: defaultdict(int))  # source -> pattern -> words
    free = dict(quotas)
    taken = dict.fromkeys(sizes, 0)

    def augmenting_path(start):
        came_from, queue, seen = {}, [start], {start}
        for pattern in queue:
            for source in members[pattern]:
                if source in came_from or source not in free:
                    continue
                came_from[source] = pattern
                if free[source] > 0:
                    path = [source]
                    while came_from[path[-1]] != start:
                        path.append(entered[came_from[path[-1]]])
                    return path, came_from
                for other, words in flow[source].items():
                    if words > 0 and other not in seen:
                        seen.add(other)
                        entered[other] = source
                        queue.append(other)
        return None, came_from

    for _ in range(max_copies):
        for pattern in sorted(sizes):
            left = sizes[pattern]
            while left > 0:
                entered = {}
                path, came_from = augmenting_path(pattern)
                if path is None:
                    break
                moved = [(s, came_from[s]) for s in path]
                amount = min([left, free[path[0]]] + [flow[entered[p]][p] for _, p in moved if p != pattern])
                for source, via in moved:
                    flow[source][via] += amount
                    if via != pattern:
                        flow[entered[via]][via] -= amount
                free[path[0]] -= amount
                taken[pattern] += amount
                left -= amount
    return taken


def mix_sources(
    docs: DataFrame,
    weights: dict | None = None,
    *,
    share: float = 1.5,
    max_copies: int = 2,
    seed: int = 17,
    weight_cycle: tuple = (5, 2, 1),
) -> DataFrame:
    """Choose how often each document enters the mix.

    ``docs`` has ``doc_id``, ``sources`` (array of source names; null is a
    source of its own, an empty or null array belongs to none and is never
    taken) and ``size`` (long, null counts as 0).  Other columns are ignored.
    Sources get ``share`` times all words, split by ``weights``; without
    weights, sources in code-point order, null last, take ``weight_cycle`` in
    turn.  A document is taken 0 to ``max_copies`` times, always whole.

    Returns one row per input row: ``doc_id, sources, size, targets`` and
    ``source_sizes`` (of each of its sources, in the same order) and ``taken``
    (words, repeats counted).  Repeated rows are
    treated as separate documents.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    members = F.array_sort(F.array_distinct(F.coalesce("sources", F.array().cast("array<string>"))))
    sized = reliable_checkpoint(
        docs.select(
            "doc_id",
            members.alias("sources"),
            F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"),
        ).select(
            "*",
            F.to_json("sources").alias("pattern"),
            F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        )
    )
    patterns = sized.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")).collect()
    pattern_size = {r.pattern: r["size"] for r in patterns}
    pattern_sources = {r.pattern: tuple(r.sources) for r in patterns}
    source_size = defaultdict(int)
    for pattern, names in pattern_sources.items():
        for name in names:
            source_size[name] += pattern_size[pattern]
    # Python compares strings by code point
    ordered = sorted(source_size, key=lambda s: (s is None, s or ""))
    if weights is None:
        weights = {s: weight_cycle[i % len(weight_cycle)] for i, s in enumerate(ordered)}
    targets = capped_targets(
        dict(source_size), {s: weights.get(s, 0) for s in ordered}, share * sum(pattern_size.values()), max_copies
    )
    taken = route_patterns(
        pattern_size, pattern_sources, {s: round(targets[s]) for s in ordered}, max_copies
    )

    plan = spark.createDataFrame(
        [
            (
                p,
                taken[p] // size if size else 0,
                taken[p] % size if size else 0,
                [float(targets[s]) for s in pattern_sources[p]],
                [int(source_size[s]) for s in pattern_sources[p]],
            )
            for p, size in pattern_size.items()
        ],
        "pattern string, copies long, rest long, targets array<double>, source_sizes array<long>",
    )
    # Seeded order in two levels, so that no task has to order a whole source:
    # running sums over hash buckets, then over the documents of one bucket.
    drawn = sized.withColumn("bucket", F.pmod("draw", F.lit(BUCKETS)))
    earlier = Window.partitionBy("pattern").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        drawn.groupBy("pattern", "bucket")
        .agg(F.sum("size").alias("words"))
        .select("pattern", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    )
    inside = (
        Window.partitionBy("pattern", "bucket")
        .orderBy("draw", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = drawn.withColumn("through", F.sum("size").over(inside)).join(buckets, ["pattern", "bucket"])
    # the document that crosses the limit is taken if its middle lies before it
    extra = F.col("before") + F.col("through") - F.col("size") / 2 < F.col("rest")
    return placed.join(plan, "pattern").select(
        "doc_id",
        "sources",
        "size",
        "targets",
        "source_sizes",
        (F.col("size") * (F.col("copies") + extra.cast("long"))).alias("taken"),
    )


def document_mix(docs: DataFrame) -> DataFrame:
    """Mix the ``documents`` table by its ``source`` column.

    Returns ``doc_id, size, source_size, target, taken`` for every row.
    """
    mixed = mix_sources(
        docs.select("doc_id", F.array("source").alias("sources"), word_count(F.col("text")).alias("size"))
    )
    return mixed.select(
        "doc_id",
        "size",
        F.get("source_sizes", F.lit(0)).alias("source_size"),
        F.get("targets", F.lit(0)).alias("target"),
        "taken",
    )
