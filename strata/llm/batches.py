"""Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterable[pa.RecordBatch], column: str,
           max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most ``max_bytes`` of ``column``,
    or a single longer row.  Empty batches vanish."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False),
                         dtype=np.int64)
        at, used = 0, 0
        while at < len(ends):
            end = max(at + 1, int(np.searchsorted(ends, used + max_bytes, "right")))
            yield batch.slice(at, end - at)
            at, used = end, int(ends[end - 1])
