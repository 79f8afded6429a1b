"""Block decoding checked by an exact round trip through a small encoder, plus chain activity."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
import struct

import pytest
from pyspark.sql import functions as F

from quarry.operators import ledger
from quarry.plans import price_jobs
from quarry.plans.sql import load_sql

from result_rows import duck_rows, normalized_rows

MAGIC = bytes.fromhex("f9beb4d9")


def varint(n: int, width: int | None = None) -> bytes:
    """Encode ``n``; ``width`` forces a (possibly non-minimal) 1, 3, 5 or 9 byte form."""
    if width is None:
        width = 1 if n < 0xFD else 3 if n <= 0xFFFF else 5 if n <= 0xFFFFFFFF else 9
    if width == 1:
        return bytes([n])
    tag, fmt = {3: (0xFD, "<H"), 5: (0xFE, "<I"), 9: (0xFF, "<Q")}[width]
    return bytes([tag]) + struct.pack(fmt, n)


def transaction(n_in: int, outputs: list[int], rnd: random.Random, width=None) -> bytes:
    out = struct.pack("<i", 1) + varint(n_in, width)
    for _ in range(n_in):
        script = bytes(rnd.randrange(256) for _ in range(rnd.randrange(0, 5)))
        out += bytes(32) + struct.pack("<I", 0) + varint(len(script), width) + script + struct.pack("<I", 0xFFFFFFFF)
    out += varint(len(outputs), width)
    for sat in outputs:
        script = bytes(rnd.randrange(256) for _ in range(rnd.randrange(0, 5)))
        out += struct.pack("<Q", sat) + varint(len(script)) + script
    return out + struct.pack("<I", 0)


def block(prev: bytes, time: int, nonce: int, txs: list[bytes], width=None) -> bytes:
    header = struct.pack("<i", 1) + prev + bytes(32) + struct.pack("<III", time, 0x1D00FFFF, nonce)
    body = header + varint(len(txs), width) + b"".join(txs)
    return MAGIC + struct.pack("<I", len(body)) + body


def test_worked_example_size():
    rnd = random.Random(0)
    tx = struct.pack("<i", 1) + varint(1) + bytes(36) + varint(0) + struct.pack("<I", 0)
    tx += varint(2) + struct.pack("<Q", 100_000_000) + varint(0) + struct.pack("<Q", 50_000_000) + varint(0)
    tx += struct.pack("<I", 0)
    rec = block(bytes(32), 1477700000, 5, [tx])
    assert len(rec) == 158 and struct.unpack_from("<I", rec, 4)[0] == 150
    blocks, read, reason = ledger.decode_file(rec)
    assert (read, reason) == (158, "end")
    assert blocks[0][3] == [(1, 2, 150_000_000)]
    del rnd


def make_files(seed: int = 3):
    """Random block files with every varint width, high nonces, padding, a bad magic and a cut end."""
    rnd = random.Random(seed)
    files, expected, report = [], [], []
    for f in range(4):
        content = b""
        kept = []
        for b in range(rnd.randrange(1, 5)):
            txs, summary = [], []
            for _ in range(rnd.randrange(1, 4)):
                outs = [rnd.randrange(0, 5 * 10**9) for _ in range(rnd.randrange(1, 4))]
                n_in = rnd.randrange(1, 3)
                txs.append(transaction(n_in, outs, rnd, width=rnd.choice([None, 3, 5, 9])))
                summary.append((n_in, len(outs), sum(outs)))
            prev = bytes(rnd.randrange(256) for _ in range(32))
            time = 1477700000 + rnd.randrange(0, 86400)
            nonce = rnd.randrange(2**31, 2**32)
            content += block(prev, time, nonce, txs, width=rnd.choice([None, 3]))
            kept.append((prev[::-1].hex(), time, nonce, summary))
        read, reason = len(content), "end"
        if f == 1:
            content += bytes(7)
            reason = "bad_magic"
        if f == 2:
            bad = block(bytes(32), 1477700000, 1, [transaction(1, [5], rnd)])
            content += b"\x00" + bad[1:] + block(bytes(32), 1477700001, 2, [transaction(1, [6], rnd)])
            reason = "bad_magic"
        if f == 3:
            extra = block(bytes(32), 1477700002, 3, [transaction(1, [7], rnd)])
            content += extra[: len(extra) - 3]
            reason = "truncated"
        files.append((f"file:/ledger/blk{f:05d}.dat", len(content), content))
        expected.append(kept)
        report.append((f"file:/ledger/blk{f:05d}.dat", len(content), len(kept), sum(len(k[3]) for k in kept), read, reason))
    files.append(("file:/ledger/empty.dat", 0, b""))
    expected.append([])
    report.append(("file:/ledger/empty.dat", 0, 0, 0, 0, "end"))
    return files, expected, report


@pytest.fixture()
def block_files(spark):
    files, expected, report = make_files()
    df = spark.createDataFrame(
        [(p, dt.datetime(2016, 10, 30), n, bytearray(c)) for p, n, c in files],
        "path string, modification_time timestamp, length long, content binary",
    )
    return df, files, expected, report


def test_decode_round_trip(block_files):
    df, files, expected, report = block_files
    got = {(r.path, r.block_index): r for r in ledger.decode_blocks(df).collect()}
    want = {}
    for (path, _, _), kept in zip(files, expected):
        for i, (prev, time, nonce, summary) in enumerate(kept):
            want[(path, i)] = (prev, time, nonce, summary)
    assert set(got) == set(want)
    for key, (prev, time, nonce, summary) in want.items():
        r = got[key]
        assert (r.prev_block_hash, r.timestamp, r.nonce, r.n_transactions) == (prev, time, nonce, len(summary))
        assert [(t.n_inputs, t.n_outputs, t.total_amount_satoshi) for t in r.transactions] == summary
        assert all(t.total_amount_btc == t.total_amount_satoshi / 1e8 and t.block_timestamp == time for t in r.transactions)


def test_decode_report(block_files):
    df, _, _, report = block_files
    got = sorted(tuple(r) for r in ledger.decode_report(df).collect())
    assert got == sorted(report)


def test_flat_transactions_and_activity(block_files, spark):
    df, _, expected, _ = block_files
    tx = ledger.decode_transactions(df)
    want = [(time, n_in, n_out, sat) for kept in expected for (_, time, _, s) in kept for (n_in, n_out, sat) in s]
    got = [(r.block_timestamp, r.n_inputs, r.n_outputs, r.total_amount_satoshi) for r in tx.collect()]
    assert sorted(got) == sorted(want)
    minutes = {}
    for time, n_in, n_out, sat in want:
        m = minutes.setdefault(time - time % 60, [0, 0.0, 0, 0])
        m[0] += 1
        m[1] += sat / 1e8
        m[2] += n_in
        m[3] += n_out
    act = {int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()): r for r in ledger.window_activity(tx).collect()}
    assert set(act) == set(minutes)
    for k, (n, btc, i, o) in minutes.items():
        assert act[k].tx_count == n and act[k].tx_volume_btc == pytest.approx(btc)
        assert act[k].avg_inputs == pytest.approx(i / n) and act[k].avg_outputs == pytest.approx(o / n)


def test_daily_quantiles_bounds(spark, sf001):
    tx = price_jobs._transactions(spark, sf001)
    pdf = tx.select("timestamp_utc", "total_amount_btc").toPandas()
    pdf["day"] = pdf["timestamp_utc"].dt.date
    got = {r.day: r for r in ledger.daily_amount_quantiles(tx).collect()}
    for day, g in pdf.groupby("day"):
        vals = sorted(g["total_amount_btc"])
        n = len(vals)
        r = got[day]
        assert r.n_tx == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            import math

            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_hourly_sums_to_transactions(spark, sf001):
    n = price_jobs._transactions(spark, sf001).count()
    assert price_jobs.hourly_chain_activity(spark, sf001).agg(F.sum("tx_count")).collect()[0][0] == n
    assert price_jobs.minute_activity(spark, sf001).agg(F.sum("tx_count")).collect()[0][0] == n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listing_against_reference_sql(spark, folder, sf001):
    tables_dir = sf001.replace("sf0.01", folder)
    got = price_jobs.block_file_listing(spark, tables_dir)
    cols, expected = duck_rows(load_sql("block_file_listing"), tables_dir, ["block_files"])
    assert got.columns == cols
    assert normalized_rows(got.collect()) == normalized_rows(expected)


def test_flatten_nested_blocks_equals_flat_decoding(block_files):
    df = block_files[0]
    cols = ["block_timestamp", "n_inputs", "n_outputs", "total_amount_satoshi", "total_amount_btc", "timestamp_utc"]
    nested = sorted(tuple(r) for r in ledger.flatten_transactions(ledger.decode_blocks(df)).select(*cols).collect())
    flat = sorted(tuple(r) for r in ledger.decode_transactions(df).select(*cols).collect())
    assert nested == flat and len(flat) > 0


def test_hourly_activity_brute_force(block_files):
    df, _, expected, _ = block_files
    tx = ledger.decode_transactions(df)
    hours = {}
    for kept in expected:
        for _, time, _, summary in kept:
            for n_in, n_out, sat in summary:
                h = hours.setdefault(time - time % 3600, [0, 0.0])
                h[0] += 1
                h[1] += sat / 1e8
    got = {int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()): r for r in ledger.window_activity(tx, "1 hour").collect()}
    assert set(got) == set(hours)
    for k, (n, btc) in hours.items():
        assert got[k].tx_count == n and got[k].tx_volume_btc == pytest.approx(btc)


def test_copied_files_add_no_blocks(spark, tmp_path):
    rnd = random.Random(8)
    # made-up blocks; the second file holds one of them again, with another transaction
    one, two, other = (block(bytes([i]) * 32, 1000 + i, i, [transaction(1, [i + 1], rnd)]) for i in range(3))
    changed = block(bytes(32), 1000, 0, [transaction(1, [5], rnd), transaction(2, [6], rnd)])
    files = {"n/b.dat": one + two, "n/a.dat": changed + other, "n/copy of b.dat": one + two, "n/c.dat": b""}
    listing = [(p, dt.datetime(2016, 1, 1), len(c), bytearray(c)) for p, c in files.items()]
    schema = "path string, modification_time timestamp, length long, content binary"
    spark.createDataFrame(listing, schema).write.parquet(str(tmp_path / "block_files.parquet"))
    got = price_jobs.unique_blocks_job(spark, str(tmp_path), str(tmp_path / "out")).collect()

    def name(raw: bytes) -> str:
        return hashlib.sha256(hashlib.sha256(raw[8:88]).digest()).digest()[::-1].hex()

    assert {(r.block_hash, r.n_transactions, r.copies, r.first_path) for r in got} == {
        (name(one), 2, 3, "n/a.dat"), (name(two), 1, 2, "n/b.dat"), (name(other), 1, 1, "n/a.dat")}
    amounts = [r.total_amount_satoshi for r in spark.read.parquet(str(tmp_path / "out/transactions")).collect()]
    assert sorted(amounts) == [2, 3, 5, 6]


def test_raw_files_are_picked_by_name_from_all_folders(spark, tmp_path):
    rnd = random.Random(9)
    for at, place in enumerate(["node 1/blocks/blk1.dat", "node 1/blocks/rev1.dat", "node2/deep/er/blk 2.dat", "blk3.dat.bak", "blk3.dat"]):
        path = tmp_path / "top" / place
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(block(bytes(32), 1000, at, [transaction(1, [at], rnd)]))
    got = price_jobs.raw_block_files(spark, str(tmp_path / "top"), str(tmp_path / "out")).collect()
    assert sorted(r.total_amount_satoshi for r in got) == [0, 2, 4]
