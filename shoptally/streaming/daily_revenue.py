"""Each branch's daily totals kept current from receipts and refunds read as streams.

Receipts and refunds are unioned into signed rows, shifted to the stores'
local wall-clock time and aggregated in tumbling one-day windows, so a window
is exactly one local business day. The watermark trails the latest event time
by the allowed lateness; rows behind it may be dropped, and windows behind it
are finalised and their state evicted. In update mode each micro-batch emits
the new totals of the days it touched; the sink appends them per batch and a
day's current row is its latest version. The batch report
``reports.daily_branch_revenue`` stays the record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions import money
from shoptally.functions.calendar import DEFAULT_TZ
from shoptally.sources.schemas import SCHEMAS, SUM_MONEY


def stream_source(spark: SparkSession, pattern: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def daily_revenue_stream(receipts: DataFrame, refunds: DataFrame, lateness: str = "48 hours",
                         tz: str = DEFAULT_TZ) -> DataFrame:
    """Streaming daily totals per (branch, local day) from streaming receipts and refunds."""
    z = money.zero()
    sales = receipts.filter(F.col("sale_date").isNotNull()).select(
        "branch_id", F.from_utc_timestamp("sale_date", tz).alias("local_ts"), F.lit(1).alias("txn"),
        money.amount("total_amount").alias("total"), money.amount("discount_amount").alias("discount"),
        z.alias("refund"))
    rets = refunds.filter(F.col("created_at").isNotNull()).select(
        "branch_id", F.from_utc_timestamp("created_at", tz).alias("local_ts"), F.lit(0).alias("txn"),
        z.alias("total"), z.alias("discount"), money.amount("refund_amount").alias("refund"))
    return (sales.unionByName(rets)
            .withWatermark("local_ts", lateness)
            .groupBy("branch_id", F.window("local_ts", "1 day").alias("w"))
            .agg(F.sum("txn").cast("long").alias("transactions"), F.sum("total").alias("_t"),
                 F.sum("discount").alias("_d"), F.sum("refund").alias("_r"))
            .select("branch_id", F.to_date(F.col("w.start")).alias("day"), "transactions",
                    (F.col("_t") - F.col("_r")).cast(SUM_MONEY).alias("revenue"),
                    F.col("_d").cast(SUM_MONEY).alias("discounts"), F.col("_r").cast(SUM_MONEY).alias("returns")))


def run_daily_revenue(spark: SparkSession, receipts_pattern: str, refunds_pattern: str, out: str,
                      checkpoint: str, lateness: str = "48 hours", files_per_batch: int | None = None,
                      tz: str = DEFAULT_TZ) -> DataFrame:
    """Run the stream over all files present now (``availableNow``), then stop.

    Progress and window state live in ``checkpoint``; a rerun after a stop
    continues from there. Each micro-batch's updated rows are appended to
    ``out`` with their batch id; the return value is the current row per day.
    """
    agg = daily_revenue_stream(stream_source(spark, receipts_pattern, "receipts", files_per_batch),
                               stream_source(spark, refunds_pattern, "refunds", files_per_batch), lateness, tz)

    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{out}/batch={batch_id}"))

    query = (agg.writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return current_daily_rows(spark, out)


def current_daily_rows(spark: SparkSession, out: str) -> DataFrame:
    """The latest emitted version of every (branch, day)."""
    rows = spark.read.parquet(out)
    return (rows.groupBy("branch_id", "day")
            .agg(F.max_by(F.struct("transactions", "revenue", "discounts", "returns"), F.col("batch_id")).alias("v"))
            .select("branch_id", "day", "v.*"))
