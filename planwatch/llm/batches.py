"""Reading the texts of Arrow batches in bulk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def text_groups(column: pa.BinaryArray, size: int) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Groups of whole texts of about ``size`` bytes; a longer text is a group of its own.

    Yields the first row, the joined bytes and where in them each text starts.
    Null texts count as empty; groups without a byte are left out.
    """
    column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data, row = column.buffers()[2], 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        if offsets[end] > offsets[row]:
            yield row, data.slice(offsets[row], offsets[end] - offsets[row]).to_pybytes(), offsets[row:end] - offsets[row]
        row = end


def joined(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``rows`` rows, except for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()
