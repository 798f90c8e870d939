"""Texts of an Arrow batch as one byte array, for vectorised work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_slices(texts: pa.Array, most: int = 1 << 16) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield ``(rows, data, starts)`` for runs of whole texts of about ``most`` bytes.

    ``data`` holds the UTF-8 bytes of the run and ``starts`` where each text
    begins, with the end of the last one added.  NULL counts as empty.  A longer
    text is a run of its own.
    """
    whole = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = whole.buffers()
    offsets = np.frombuffer(offsets, np.int64)[whole.offset:whole.offset + len(whole) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(whole):
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), len(whole))
        yield slice(first, last), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def sums_between(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Column sums of the rows from each start to the next; 0 where there are none."""
    out = np.zeros((len(starts) - 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    full = np.flatnonzero(starts[1:] > starts[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, starts[:-1][full], axis=0, dtype=out.dtype)
    return out
