"""Arrow batches in small parts, so that Python tasks hold little at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

ROWS = 500


def small_parts(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in parts of at most ``rows``."""
    return (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))
