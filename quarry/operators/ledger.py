"""Raw ledger block files: decoding, per-file reports, transactions and chain activity.

Block files are the rows of a binary-file listing ``(path, length, content)``
(``spark.read.format("binaryFile")`` gives exactly that).  A file is a
sequence of records::

    record  = magic(f9 be b4 d9) size:u32 header n_tx:varint tx*
    header  = version:i32 prev_hash:32B merkle_root:32B time:u32 bits:u32 nonce:u32
    tx      = version:i32 n_in:varint input* n_out:varint output* lock_time:u32
    input   = prev_tx:32B index:u32 script_len:varint script sequence:u32
    output  = satoshi:u64 script_len:varint script
    varint  = one byte below 0xfd, or 0xfd + u16, or 0xfe + u32, or 0xff + u64

all little-endian.  A file cannot be split, so decoding runs one file at a
time inside Arrow-batched Python tasks (``mapInArrow``); everything after
decoding is plain DataFrame work.  Decoding stops at the first record whose
magic is missing or wrong, or that runs past the end of the file; the blocks
before it are kept and the size field is read but not checked.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

MAGIC = b"\xf9\xbe\xb4\xd9"
SATOSHI_PER_BTC = 100_000_000
HEADER_BYTES = 80
MAX_SATOSHI = (1 << 63) - 1

TX_FIELDS = [
    ("block_timestamp", pa.int64(), "bigint"),
    ("n_inputs", pa.int32(), "int"),
    ("n_outputs", pa.int32(), "int"),
    ("total_amount_satoshi", pa.int64(), "bigint"),
    ("total_amount_btc", pa.float64(), "double"),
]
TX_STRUCT = pa.struct([(n, t) for n, t, _ in TX_FIELDS])
TX_DDL = ", ".join(f"{n}: {d}" for n, _, d in TX_FIELDS)

BLOCK_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("block_index", pa.int32()),
        ("prev_block_hash", pa.string()),
        ("timestamp", pa.int64()),
        ("nonce", pa.int64()),
        ("n_transactions", pa.int32()),
        ("transactions", pa.list_(TX_STRUCT)),
        ("block_hash", pa.string()),
    ]
)
BLOCK_DDL = (
    "path string, block_index int, prev_block_hash string, timestamp bigint, nonce bigint, "
    f"n_transactions int, transactions array<struct<{TX_DDL}>>, block_hash string"
)

FLAT_SCHEMA = pa.schema(
    [("path", pa.string()), ("block_index", pa.int32()), ("tx_index", pa.int32())] + [(n, t) for n, t, _ in TX_FIELDS]
)
FLAT_DDL = "path string, block_index int, tx_index int, " + ", ".join(f"{n} {d}" for n, _, d in TX_FIELDS)

REPORT_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("length", pa.int64()),
        ("blocks", pa.int64()),
        ("transactions", pa.int64()),
        ("bytes_read", pa.int64()),
        ("stop_reason", pa.string()),
    ]
)
REPORT_DDL = "path string, length bigint, blocks bigint, transactions bigint, bytes_read bigint, stop_reason string"


class _Overrun(Exception):
    """A field runs past the end of the file."""


class _Corrupt(Exception):
    """A value no valid record can hold."""


_U16 = struct.Struct("<H")
_U32 = struct.Struct("<I")
_U64 = struct.Struct("<Q")


def _varint(buf: memoryview, pos: int, end: int) -> tuple[int, int]:
    if pos >= end:
        raise _Overrun
    first = buf[pos]
    if first < 0xFD:
        return first, pos + 1
    width = {0xFD: 2, 0xFE: 4, 0xFF: 8}[first]
    if pos + 1 + width > end:
        raise _Overrun
    unpacker = {2: _U16, 4: _U32, 8: _U64}[width]
    return unpacker.unpack_from(buf, pos + 1)[0], pos + 1 + width


def _need(pos: int, n: int, end: int) -> int:
    if pos + n > end:
        raise _Overrun
    return pos + n


def _transaction(buf: memoryview, pos: int, end: int) -> tuple[int, int, int, int]:
    """Parse one transaction at ``pos``: ``(n_in, n_out, satoshi, next_pos)``."""
    pos = _need(pos, 4, end)
    n_in, pos = _varint(buf, pos, end)
    for _ in range(n_in):
        pos = _need(pos, 36, end)
        script, pos = _varint(buf, pos, end)
        pos = _need(pos, script + 4, end)
    n_out, pos = _varint(buf, pos, end)
    total = 0
    for _ in range(n_out):
        start = pos
        pos = _need(pos, 8, end)
        total += _U64.unpack_from(buf, start)[0]
        script, pos = _varint(buf, pos, end)
        pos = _need(pos, script, end)
    pos = _need(pos, 4, end)
    if total > MAX_SATOSHI or n_in > 0x7FFFFFFF or n_out > 0x7FFFFFFF:
        raise _Corrupt
    return n_in, n_out, total, pos


def decode_file(content: bytes):
    """Decode one block file.

    Returns ``(blocks, bytes_read, stop_reason)`` where each block is
    ``(prev_block_hash, time, nonce, [(n_in, n_out, satoshi), ...], header)``,
    ``bytes_read`` is the offset just after the last kept block and
    ``stop_reason`` is ``end``, ``truncated`` or ``bad_magic``.
    """
    buf = memoryview(content)
    end = len(buf)
    pos = 0
    blocks = []
    while True:
        if pos == end:
            return blocks, pos, "end"
        if pos + 4 > end or bytes(buf[pos : pos + 4]) != MAGIC:
            return blocks, pos, "bad_magic"
        try:
            cur = _need(pos + 4, 4, end)
            header = cur
            cur = _need(cur, HEADER_BYTES, end)
            prev_hash = bytes(buf[header + 4 : header + 36])[::-1].hex()
            time = _U32.unpack_from(buf, header + 68)[0]
            nonce = _U32.unpack_from(buf, header + 76)[0]
            n_tx, cur = _varint(buf, cur, end)
            txs = []
            for _ in range(n_tx):
                n_in, n_out, total, cur = _transaction(buf, cur, end)
                txs.append((n_in, n_out, total))
            if n_tx > 0x7FFFFFFF:
                raise _Corrupt
        except _Overrun:
            return blocks, pos, "truncated"
        except _Corrupt:
            return blocks, pos, "bad_magic"
        blocks.append((prev_hash, time, nonce, txs, bytes(buf[header : header + HEADER_BYTES])))
        pos = cur


def block_hash(header: bytes) -> str:
    """The name of a block: its header hashed twice, in the usual reverse byte order."""
    return hashlib.sha256(hashlib.sha256(header).digest()).digest()[::-1].hex()


def _batched(rows: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(rows, schema=schema)


def _decode_batches(mode: str, rows_per_batch: int = 50_000):
    """The ``mapInArrow`` function for one output ``mode``: blocks, flat or report."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = {"blocks": BLOCK_SCHEMA, "flat": FLAT_SCHEMA, "report": REPORT_SCHEMA}[mode]
        out = {f.name: [] for f in schema}
        size = 0
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                raw = contents[i].as_py() or b""
                blocks, read, reason = decode_file(raw)
                if mode == "report":
                    out["path"].append(path)
                    out["length"].append(len(raw))
                    out["blocks"].append(len(blocks))
                    out["transactions"].append(sum(len(b[3]) for b in blocks))
                    out["bytes_read"].append(read)
                    out["stop_reason"].append(reason)
                    size += 1
                for b_index, (prev_hash, time, nonce, txs, header) in enumerate(blocks):
                    if mode == "blocks":
                        out["path"].append(path)
                        out["block_index"].append(b_index)
                        out["prev_block_hash"].append(prev_hash)
                        out["timestamp"].append(time)
                        out["nonce"].append(nonce)
                        out["n_transactions"].append(len(txs))
                        out["block_hash"].append(block_hash(header))
                        out["transactions"].append(
                            [
                                {
                                    "block_timestamp": time,
                                    "n_inputs": n_in,
                                    "n_outputs": n_out,
                                    "total_amount_satoshi": sat,
                                    "total_amount_btc": sat / SATOSHI_PER_BTC,
                                }
                                for n_in, n_out, sat in txs
                            ]
                        )
                        size += 1 + len(txs)
                    elif mode == "flat":
                        for t_index, (n_in, n_out, sat) in enumerate(txs):
                            out["path"].append(path)
                            out["block_index"].append(b_index)
                            out["tx_index"].append(t_index)
                            out["block_timestamp"].append(time)
                            out["n_inputs"].append(n_in)
                            out["n_outputs"].append(n_out)
                            out["total_amount_satoshi"].append(sat)
                            out["total_amount_btc"].append(sat / SATOSHI_PER_BTC)
                        size += len(txs)
                    if size >= rows_per_batch:
                        yield _batched(out, schema)
                        out = {f.name: [] for f in schema}
                        size = 0
        if any(out.values()):
            yield _batched(out, schema)

    return run


def list_block_files(files: DataFrame) -> DataFrame:
    """``(path, length, modification_time)`` of every file, without reading contents."""
    return files.select("path", "length", "modification_time")


def name_blocks(files: DataFrame) -> DataFrame:
    """One row per kept block with header fields, nested transaction summaries and ``block_hash``."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(_decode_batches("blocks"), BLOCK_DDL)


def decode_blocks(files: DataFrame) -> DataFrame:
    """One row per kept block with header fields and nested transaction summaries."""
    return name_blocks(files).drop("block_hash")


def unique_blocks(named: DataFrame) -> DataFrame:
    """Each block once: ``(block_hash, prev_block_hash, timestamp, n_transactions, copies, first_path, block_index)``.

    ``named`` are the rows of :func:`name_blocks`; their transactions aren't read.  ``copies`` counts the
    rows that hold the block.  The other columns come from the copy with the least path, the earliest there.
    """
    place = F.struct("path", "block_index")
    first = F.min(F.struct(place.alias("place"), "prev_block_hash", "timestamp", "n_transactions"))
    found = named.groupBy("block_hash").agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
    return found.select(
        "block_hash", "first.prev_block_hash", "first.timestamp", "first.n_transactions", "copies",
        F.col("first.place.path").alias("first_path"), "first.place.block_index",
    )


def decode_report(files: DataFrame) -> DataFrame:
    """One row per file: kept blocks and transactions, bytes read and why decoding stopped."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(_decode_batches("report"), REPORT_DDL)


def decode_transactions(files: DataFrame) -> DataFrame:
    """One row per transaction of every kept block, keyed by ``(path, block_index, tx_index)``."""
    ship_package(files.sparkSession)
    flat = files.select("path", "content").mapInArrow(_decode_batches("flat"), FLAT_DDL)
    return flat.withColumn("timestamp_utc", F.timestamp_seconds("block_timestamp"))


def flatten_transactions(blocks: DataFrame) -> DataFrame:
    """One row per transaction of decoded blocks, with ``timestamp_utc`` from the block time."""
    return blocks.select(F.inline("transactions")).withColumn("timestamp_utc", F.timestamp_seconds("block_timestamp"))


def window_activity(tx: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Per tumbling UTC window: ``tx_count, tx_volume_btc, avg_inputs, avg_outputs``.

    Windows are aligned to the epoch, so they never depend on a local clock.
    """
    return (
        tx.groupBy(F.window("timestamp_utc", duration).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.sum("total_amount_btc").alias("tx_volume_btc"),
            F.avg("n_inputs").alias("avg_inputs"),
            F.avg("n_outputs").alias("avg_outputs"),
        )
        .select(F.col("w.start").alias("window_start"), "tx_count", "tx_volume_btc", "avg_inputs", "avg_outputs")
    )


def daily_amount_quantiles(tx: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 1000) -> DataFrame:
    """Per UTC day: exact transaction count and approximate quantiles of ``total_amount_btc``.

    ``percentile_approx`` keeps a mergeable summary per task, so a day with a
    large share of all transactions costs a bounded amount of memory; its
    rank error is at most ``n / accuracy`` and every value returned is a value
    of that day.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp_utc") / F.lit(86400)).cast("int"))
    q = F.percentile_approx("total_amount_btc", list(quantiles), accuracy)
    per_day = tx.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n_tx"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return per_day.select("day", "n_tx", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
