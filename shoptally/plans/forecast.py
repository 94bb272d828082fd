"""Receipts expected per branch and day, so that tills can be staffed.

A branch's forecast is its recent level times two factors: the weekday's, learned from
the branch and drawn towards the chain's where a branch has few receipts, and the
season's, the chain's receipts around the same date a year earlier. Only tables with a
row per day or per branch and day are left after one aggregation of the receipts.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptally.functions.calendar import local_day
from shoptally.session import staged
from shoptally.sources.tables import Tables

LEVEL_DAYS = 56
YEAR = 365
SEASON_REACH = 3  # days on either side that a season's day is averaged over
SEASON_WEIGHT = 20  # receipts a week by which seasons are drawn towards each other
CHAIN_WEIGHT = 300  # receipts by which a branch's weekdays are drawn towards the chain's


def daily_receipts(t: Tables) -> DataFrame:
    """branch_id, day (local) and n, for days with receipts."""
    return (t.receipts.filter(F.col("branch_id").isNotNull() & F.col("sale_date").isNotNull())
            .groupBy("branch_id", local_day(F.col("sale_date")).alias("day")).agg(F.count(F.lit(1)).alias("n")))


def _calendar(spark, first: date, days: int) -> DataFrame:
    return (spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
            .withColumn("weekday", F.dayofweek("day")))


def forecast_receipts(daily: DataFrame, first_day: date, days: int = 28) -> DataFrame:
    """branch_id, day and forecast for ``days`` days from ``first_day``, learned from earlier days only.

    There is a row for every branch with an earlier receipt. Without receipts a year
    earlier, all seasons count as equal; a branch without recent receipts gets 0.
    """
    spark = daily.sparkSession
    past = staged(daily.filter(F.col("day") < F.lit(first_day)), "daily-receipts")
    level_from = first_day - timedelta(days=LEVEL_DAYS)
    year = past.filter(F.col("day") >= F.lit(first_day - timedelta(days=YEAR - 1))).withColumn("weekday", F.dayofweek("day"))

    chain = year.groupBy("weekday").agg(F.sum("n").alias("on_weekday"))
    all_n = F.sum("on_weekday").over(Window.partitionBy())
    weekdays = chain.select("weekday", (F.col("on_weekday") / all_n).alias("share"))

    # The chain's receipts a week around the date one year before each day that counts.
    dates = _calendar(spark, level_from - timedelta(days=YEAR + SEASON_REACH), LEVEL_DAYS + days + 2 * SEASON_REACH)
    near = Window.partitionBy().orderBy("day").rowsBetween(-SEASON_REACH, SEASON_REACH)
    totals = past.groupBy("day").agg(F.sum("n").alias("n"))
    before = (dates.join(totals, "day", "left").join(weekdays, "weekday", "left")
              .withColumn("level", F.avg(F.coalesce("n", F.lit(0)) / F.col("share")).over(near))
              .select(F.date_add("day", YEAR).alias("day"), (F.col("level") + SEASON_WEIGHT).alias("season")))
    known = past.agg(F.min("day") <= F.lit(level_from - timedelta(days=YEAR))).first()[0]
    shape = _calendar(spark, level_from, LEVEL_DAYS + days).join(before, "day", "left").select(
        "day", "weekday", (F.col("season") if known else F.lit(1.0)).alias("season"))

    own = year.groupBy("branch_id", "weekday").agg(F.sum("n").alias("own"))
    branches = past.groupBy("branch_id").agg(
        F.sum(F.when(F.col("day") >= F.lit(level_from), F.col("n")).otherwise(0)).alias("recent"),
        F.sum(F.when(F.col("day") >= F.lit(first_day - timedelta(days=YEAR - 1)), F.col("n")).otherwise(0)).alias("in_year"))
    factors = (branches.join(F.broadcast(weekdays)).join(own, ["branch_id", "weekday"], "left").select(
        "branch_id", "recent", "weekday",
        ((F.coalesce("own", F.lit(0)) + CHAIN_WEIGHT * F.col("share")) / (F.col("in_year") + CHAIN_WEIGHT)).alias("factor")))
    expected = factors.join(F.broadcast(shape), "weekday").withColumn("weight", F.col("factor") * F.col("season"))
    recent_weight = F.sum(F.when(F.col("day") < F.lit(first_day), F.col("weight"))).over(Window.partitionBy("branch_id"))
    return (expected.withColumn("forecast", F.col("recent") * F.col("weight") / recent_weight)
            .filter(F.col("day") >= F.lit(first_day)).select("branch_id", "day", "forecast"))


def branch_sales_forecast(t: Tables, first_day: date, days: int = 28) -> DataFrame:
    """:func:`forecast_receipts` beside the receipts that each branch then had."""
    daily = daily_receipts(t)
    return forecast_receipts(daily, first_day, days).join(daily, ["branch_id", "day"], "left").select(
        "branch_id", "day", "forecast", F.coalesce("n", F.lit(0)).alias("actual"))
