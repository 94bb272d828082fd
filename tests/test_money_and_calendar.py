"""Exact half-up money arithmetic, local business days and document numbers."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from shoptally.functions import money
from shoptally.functions.calendar import day_bounds, local_day, rolling_bounds
from tests.builders import utc


def test_local_days_follow_the_zone(spark):
    rows = [(utc(2024, 1, 15, 18, 29, 59),), (utc(2024, 1, 15, 18, 30, 0),), (utc(2001, 7, 30, 18, 15, 0),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = [r[0] for r in df.select(local_day("ts")).collect()]
    assert got == [date(2024, 1, 15), date(2024, 1, 16), date(2001, 7, 31)]


def test_day_bounds_are_local_midnights():
    lo, hi = day_bounds(date(2025, 1, 1), date(2025, 1, 1))
    assert lo == utc(2024, 12, 31, 18, 30) and hi == utc(2025, 1, 1, 18, 30)
    with pytest.raises(ValueError):
        day_bounds(date(2025, 2, 1), date(2025, 1, 1))


def test_rolling_window_ends_at_as_of():
    lo, hi = rolling_bounds(utc(2025, 12, 31, 18, 29, 59), 30)
    assert hi == utc(2025, 12, 31, 18, 29, 59) and lo == utc(2025, 12, 1, 18, 29, 59)


def test_mean_rounds_once_exactly(spark):
    df = spark.createDataFrame([(1,), (2,)], "c int").select(F.lit(10.05).cast("decimal(20,2)").alias("s"),
                                                               F.lit(2).alias("n"))
    assert str(df.select(money.mean_half_up(F.col("s"), F.col("n"))).first()[0]) == "5.03"


def test_margin_is_zero_without_revenue(spark):
    df = spark.range(1).select(money.margin_pct(F.lit(300).cast("decimal(20,2)"), F.lit(1200).cast("decimal(20,2)")).alias("m"),
                               money.margin_pct(F.lit(-5).cast("decimal(20,2)"), F.lit(0).cast("decimal(20,2)")).alias("z"))
    row = df.first()
    assert row["m"] == 25.0 and row["z"] == 0.0
