"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on: instants are stored in UTC, adaptive
# execution re-plans joins and skewed partitions from runtime sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

OUTPUT_DIR_CONF = "spark.shoptally.output.dir"
STREAM_DIR_CONF = "spark.shoptally.stream.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a running session; the time zone matters most."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    When the session names none, checkpoints go under the job output root,
    which lies in the warehouse unless configured otherwise; lineage is never
    cut on a machine-local folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None) or f"{output_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    return path


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: the configured output folder, else the warehouse."""
    path = spark.conf.get(OUTPUT_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shoptally"


def stream_dir(spark: SparkSession, job: str) -> str:
    """Where a stream job keeps its output and checkpoint.

    With ``spark.shoptally.stream.dir`` set, a job that stopped goes on from
    there when it is started again; without it, every start is a new run.
    """
    path = spark.conf.get(STREAM_DIR_CONF, None)
    return f"{path.rstrip('/')}/{job}" if path else new_run_dir(spark, job)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, so no run overwrites a path being read."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it back.

    It is computed once however often it is read, and losing an executor repeats none of it.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
