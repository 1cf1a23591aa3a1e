"""Reading text columns inside Python workers.

Words are runs of bytes other than space and the controls 0x09 to 0x0D, which is
what ``bytes.split`` yields; ``bytes.lower`` changes A-Z only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null gives no bytes."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def word_bounds(words: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words joined by single spaces, and where each begins and ends in there."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    return b" ".join(words), ends - lengths, ends


def slices(batch: pa.RecordBatch, column: str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` whose texts in ``column`` have about ``size`` bytes, at least one row each."""
    lengths = pa.compute.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths) // size
    starts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
    for start, stop in zip(starts, starts[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)
