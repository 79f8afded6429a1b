"""Keyed tables of micro-batches: merging, replays and restarts."""

from __future__ import annotations

import random

from quarry.streaming import batches, word_count

SCHEMA = "key long, value string"


def test_merged_table_equals_all_batches(spark, tmp_path):
    rnd, table, want = random.Random(1), str(tmp_path / "table"), {}
    assert batches.latest_by_key(spark, table, ["key"], SCHEMA).collect() == []
    for batch_id in range(11):
        rows = {rnd.randrange(20): f"batch {batch_id}" for _ in range(5)}
        want |= rows
        frame = spark.createDataFrame(list(rows.items()), SCHEMA).coalesce(1)
        assert batches.write_batch(frame, table, batch_id, ["key"], merge_every=4)
        # a replay of the batch changes nothing, whatever it holds
        assert not batches.write_batch(frame.limit(0), table, batch_id, ["key"], merge_every=4)
        assert dict(batches.latest_by_key(spark, table, ["key"]).collect()) == want
    read = batches.latest_by_key(spark, table, ["key"]).inputFiles()
    assert {f.split("/")[-2] for f in read} == {"upto=7", "batch=8", "batch=9", "batch=10"}


def test_stop_before_the_merge_is_made_up_for(spark, tmp_path):
    table, rows = str(tmp_path / "table"), spark.createDataFrame([(1, "a")], SCHEMA)
    rows.write.parquet(f"{table}/batch=0")  # written, then stopped
    assert not batches.write_batch(rows, table, 0, ["key"], merge_every=1)
    assert (tmp_path / "table.merged" / "upto=0" / "_SUCCESS").exists()


def test_running_counts_survive_restarts_and_merges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches.write_batch, "__defaults__", (2,))
    landing, counts, state = (str(tmp_path / n) for n in ("landing", "counts", "state"))
    for round_no in range(5):
        spark.createDataFrame([(f"one word{chr(97 + round_no)}",)], "line string").coalesce(1).write.mode("append").parquet(landing)
        lines = spark.readStream.schema("line string").parquet(landing)
        word_count.start_word_count(lines, counts, state, availableNow=True).awaitTermination()
    got = dict(word_count.current_counts(spark, counts).collect())
    assert got == {"one": 5, **{f"word{c}": 1 for c in "abcde"}}
