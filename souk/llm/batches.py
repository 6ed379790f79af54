"""Arrow batches cut to a size that keeps a task's memory small."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES = 1 << 22


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows with at most ``most`` bytes in a column, or a single longer row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, row = np.cumsum(sizes), 0
        while row < len(batch):
            end = max(row + 1, int(np.searchsorted(ends, ends[row] - sizes[row] + most, "right")))
            yield batch.slice(row, end - row)
            row = end
