"""Streams equal their batch counterparts, across stops and restarts from a checkpoint."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoptally.plans import reports
from shoptally.sources.requests import request_stream
from shoptally.sources.tables import load_tables
from shoptally.streaming import daily_revenue
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def split(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``order_col`` order; returns the file folders."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p}")
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage_files(paths, folder, upto):
    """Expose the first ``upto`` split files in ``folder`` (as links, like new arrivals)."""
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"{i:03d}-{name}")
                if not os.path.exists(target):
                    os.symlink(os.path.join(p, name), target)


def test_daily_revenue_stream_equals_batch_across_restart(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    work = tempfile.mkdtemp(prefix="stream-rev-")
    r_parts = split(t.receipts, "sale_date", 3, f"{work}/r")
    f_parts = split(t.refunds, "created_at", 3, f"{work}/f")
    ckpt, out = f"{work}/ckpt", f"{work}/out"
    stage_files(r_parts, f"{work}/in_r", 2)
    stage_files(f_parts, f"{work}/in_f", 2)
    daily_revenue.run_daily_revenue(spark, f"{work}/in_r", f"{work}/in_f", out, ckpt, lateness="3650 days",
                                    files_per_batch=1)
    stage_files(r_parts, f"{work}/in_r", 3)
    stage_files(f_parts, f"{work}/in_f", 3)
    got = daily_revenue.run_daily_revenue(spark, f"{work}/in_r", f"{work}/in_f", out, ckpt, lateness="3650 days",
                                          files_per_batch=1)
    assert_same_rows(got.toPandas(), reports.daily_branch_revenue(t).toPandas())
