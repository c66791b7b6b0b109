"""Text columns as flat byte arrays, for vectorised work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes worked on at once; a longer text is a part of its own.
PART_BYTES = 1 << 20


def text_parts(column: pa.Array, part_bytes: int = PART_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``column`` in runs of whole texts: the number of the first row, the UTF-8 bytes, and where each text starts and the last ends.

    A null has no bytes.
    """
    flat = pa.concat_arrays([column.cast(pa.large_string()).fill_null("")])
    if not len(flat):
        return
    _, starts, data = flat.buffers()
    offsets = np.frombuffer(starts, np.int64)[flat.offset:flat.offset + len(flat) + 1]
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(flat):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + part_bytes, "right")) - 1)
        end = min(end, len(flat))
        yield row, values[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end
