"""Cut Arrow columns of texts into pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def text_offsets(column: pa.Array) -> np.ndarray:
    """Byte offsets of a string column: text ``i`` spans ``[offsets[i], offsets[i + 1])``."""
    return np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1]


def slices_by_bytes(column: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold at most ``max_bytes`` together; a longer text stands alone."""
    start, rows = 0, len(column)
    if not rows:
        return
    offsets = text_offsets(column)
    while start < rows:
        stop = int(np.searchsorted(offsets, int(offsets[start]) + max_bytes, side="right")) - 1
        stop = min(rows, max(stop, start + 1))
        yield start, stop
        start = stop
