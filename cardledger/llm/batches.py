"""Arrow batches as flat numpy arrays, and back."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time, to bound the arrays made of it. A longer text is handled by itself.
SLICE_BYTES = 4_000_000


def binary_rows(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive slices of ``data``, as little-endian bytes; ``ends`` begins with 0."""
    offsets = (ends * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def joined(rows: pa.Array, dtype: str) -> np.ndarray:
    """The values of all binary rows, one after the other."""
    ends = np.frombuffer(rows.buffers()[1], dtype=np.int32)[rows.offset:rows.offset + len(rows) + 1]
    return np.frombuffer(rows.buffers()[2] or b"", dtype=np.uint8)[ends[0]:ends[-1]].view(dtype)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have about ``size`` bytes at most."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + size, side="right")))
            # A copy, as offsets of sliced arrays survive some kernels and not others.
            yield batch.take(pa.array(np.arange(at, to)))
            at = to
