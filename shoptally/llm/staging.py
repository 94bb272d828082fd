"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from shoptally.session import checkpoint_dir


def new_folder(df: DataFrame, name: str) -> str:
    """A fresh path for one intermediate table, in ``spark.checkpoint.dir``."""
    return f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    What follows starts from the written table: it is computed once however often
    it is read, and the loss of an executor repeats none of it.
    """
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
