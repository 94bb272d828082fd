"""Running totals in a global order, without one task that sees all rows of a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptally.llm.staging import staged


def with_totals_before(df: DataFrame, keys: list[str], order: list[str], totals: dict[str, str]) -> DataFrame:
    """Add, for each ``{new column: summed column}``, the sum over earlier rows of the same key.

    Rows are dealt into ranges of ``keys`` and ``order``, so a key with a third of
    all rows spans many ranges. Each range sums its own rows; what earlier ranges
    of the key hold is added from one row per range. ``keys`` must not be null.
    """
    ranged = staged(df.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()), "ordered")
    sums = ranged.groupBy(*keys, "_range").agg(*[F.sum(c).alias(f"_sum_{n}") for n, c in totals.items()])
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, "_range", *[F.coalesce(F.sum(f"_sum_{n}").over(earlier), F.lit(0)).alias(f"_off_{n}")
                                             for n in totals])
    inside = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumns({f"_in_{n}": F.coalesce(F.sum(c).over(inside), F.lit(0)) for n, c in totals.items()})
    return summed.join(offsets, [*keys, "_range"]).select(
        *df.columns, *[(F.col(f"_off_{n}") + F.col(f"_in_{n}")).alias(n) for n in totals])
