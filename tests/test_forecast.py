"""The forecast against weekday means, and what it may learn from."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from shoptally.plans import forecast
from shoptally.sources.tables import load_tables
from tests.conftest import data_dir

FIRST = date(2025, 12, 4)


@pytest.mark.parametrize("scale,allowed", [("sf0.01", 1.5), ("sf0.1", 0.8)])
def test_error_against_weekday_means(spark, scale, allowed):
    t = load_tables(spark, data_dir(scale))
    rows = forecast.branch_sales_forecast(t, FIRST).collect()
    daily = {(r["branch_id"], r["day"]): r["n"] for r in forecast.daily_receipts(t).collect()}
    branches = {b for b, day in daily if day < FIRST}
    assert {(r["branch_id"], r["day"]) for r in rows} == {(b, FIRST + timedelta(days=i)) for b in branches for i in range(28)}
    assert all(r["actual"] == daily.get((r["branch_id"], r["day"]), 0) and r["forecast"] >= 0 for r in rows)
    mean = lambda b, day: sum(daily.get((b, day - timedelta(days=7 * k)), 0) for k in range(1, 13)
                              if FIRST - timedelta(days=56) <= day - timedelta(days=7 * k) < FIRST) / 8
    error = sum(abs(r["forecast"] - r["actual"]) for r in rows)
    assert error <= allowed * sum(abs(mean(r["branch_id"], r["day"]) - r["actual"]) for r in rows)


def test_later_receipts_do_not_matter(spark):
    daily = forecast.daily_receipts(load_tables(spark, data_dir()))
    changed = daily.withColumn("n", F.when(F.col("day") >= F.lit(FIRST), F.lit(10_000)).otherwise(F.col("n")))
    assert sorted(forecast.forecast_receipts(daily, FIRST).collect()) == sorted(forecast.forecast_receipts(changed, FIRST).collect())


def test_a_short_history_repeats_its_weeks(spark):
    """500 receipts each Monday, 100 on other days, made up for the test; no season is known."""
    days = [FIRST - timedelta(days=i) for i in range(1, 57)]
    rows = [(1, d, 500 if d.weekday() == 0 else 100) for d in days] + [(3, FIRST, 5)]
    out = forecast.forecast_receipts(spark.createDataFrame(rows, "branch_id long, day date, n long"), FIRST, 7).collect()
    assert {r["branch_id"] for r in out} == {1}
    assert {r["day"].weekday(): round(r["forecast"]) for r in out} == {w: 500 if w == 0 else 100 for w in range(7)}
