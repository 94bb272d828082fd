"""The table bundle: every retail table read with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptally.sources.schemas import SCHEMAS


class Tables:
    """Lazily read retail tables under one root folder.

    Each table lives at ``{root}/{name}.parquet`` (a file or a folder of
    files) and is read with its declared schema, so Parquet filters and
    column pruning reach the scan. ``overrides`` substitutes DataFrames for
    named tables, which is how jobs chain: the outputs of one step become the
    inputs of the next without rewriting the bundle.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name} has no source")
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A bundle that reads the same root but uses the given frames for those names."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Open the retail tables under ``root``."""
    return Tables(spark, root)


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                    num_partitions: int = 64) -> DataFrame:
    """Read one table over JDBC, split into ranges of ``id`` so reads run in parallel.

    The id bounds come from one small ``min``/``max`` query on the database.
    The declared schema is applied by casting, since JDBC reports its own types.
    """
    bounds = spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {name}) b",
                             properties=properties).first()
    lo, hi = (bounds["LO"] if "LO" in bounds else bounds[0]), (bounds["HI"] if "HI" in bounds else bounds[1])
    if lo is None:
        df = spark.read.jdbc(url, name, properties=properties)
    else:
        df = spark.read.jdbc(url, name, column="id", lowerBound=int(lo), upperBound=int(hi) + 1,
                             numPartitions=num_partitions, properties=properties)
    lower = {c.lower(): c for c in df.columns}
    return df.select([df[lower[f.name.lower()]].cast(f.dataType).alias(f.name)
                      for f in SCHEMAS[name].fields if f.name.lower() in lower])
