"""Joins against small dimensions whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stores and staff are dimensions of the business, not of the traffic: a chain
# has hundreds or thousands of branches, never millions. Anything beyond this
# row count is not broadcast.
MAX_BROADCAST_ROWS = 100_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its row count is proven small, else ``df`` unchanged,
    leaving Spark to pick a shuffled strategy."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def with_all_branches(rows: DataFrame, branches: DataFrame) -> DataFrame:
    """Pair every row with every branch, for outputs that list each (branch, item).

    The output is itself the product, so its size is the feature; the branch
    side is broadcast only after its size is checked, and each task pairs its
    own slice of ``rows`` locally.
    """
    return rows.crossJoin(checked_broadcast(branches))
