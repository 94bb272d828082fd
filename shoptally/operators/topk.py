"""Top-k rows per group without sending a hot group's rows to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    Written as ``row_number() <= k`` so that Spark plans a partial group
    limit before the shuffle: every map task sends at most ``k`` rows per
    group, so a group holding a third of the data reaches its reducer as at
    most ``k`` rows per map task, never as all of its rows. The order must be
    total (end it with a unique column) for the result to be exact.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
