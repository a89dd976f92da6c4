"""Helpers for Arrow batches of sorted rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Number lists without nulls as rows; shorter ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    numbers = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return numbers.reshape(-1, width)
    out = np.zeros((len(column), width), numbers.dtype)
    out[np.arange(width) < sizes[:, None]] = numbers
    return out


def whole_groups(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[pa.RecordBatch]:
    """Cut rows sorted by an integer ``column`` anew, so that equal keys never stand in two batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(column).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1].column(column)[-1].as_py() != keys[0]):
            if last:
                held.append(batch.slice(0, last))
            yield pa.concat_batches(held)
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.concat_batches(held)
