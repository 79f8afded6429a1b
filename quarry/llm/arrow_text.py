"""Work on Arrow batches of text in bounded slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000


def text_slices(batches: Iterator[pa.RecordBatch], column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``size`` bytes (or list items) in each.

    A single longer value comes alone.  Empty batches are dropped.
    """
    for batch in batches:
        lengths = np.asarray(pc.fill_null(_lengths(batch.column(column)), 0))
        part = np.cumsum(lengths) // size
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(lengths)]
        for start, end in zip(starts, starts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def _lengths(values: pa.Array) -> pa.Array:
    if pa.types.is_list(values.type):
        return pc.list_value_length(values)
    return pc.binary_length(values)


def text_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset of each (one more than texts)."""
    values = pc.fill_null(values.cast(pa.large_string()), "")
    _, offsets, data = pa.concat_arrays([values]).buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[values.offset : values.offset + len(values) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.empty(0, dtype=np.uint8), np.zeros(len(values) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def with_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array], drop: str | None = None) -> pa.RecordBatch:
    """``batch`` with further columns at the end, in place of any of the same name."""
    kept = {n: c for n, c in zip(batch.schema.names, batch.columns) if n != drop and n not in columns}
    return pa.RecordBatch.from_pydict(kept | columns)
