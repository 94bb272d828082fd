"""Checkout run continuously on the request log read as a stream.

Each micro-batch is admitted by the batch checkout against what the batch before it
left: the stock rows changed so far and the highest receipt and line ids. It reads that
one batch's state, never the outputs of all earlier ones. Copies of a request are
dropped by the stream itself, which remembers every seq in its state store. A batch
writes its outputs to its own folder and its commit last; a batch replayed after a
crash finds its commit there and writes nothing, so no request is processed twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.plans import checkout
from shoptally.plans.stock import stage
from shoptally.sources.schemas import SCHEMAS
from shoptally.sources.tables import Tables
from shoptally.streaming.stock_ledger import with_state_store

NUMBERED = ("receipts", "receipt_lines")  # tables whose ids go on from batch to batch


def _commit_of(spark: SparkSession, out: str, batch_id: int) -> dict | None:
    """The highest ids after a batch, or None if it has not committed."""
    try:
        return spark.read.parquet(f"{out}/batch={batch_id}/commit").first().asDict()
    except AnalysisException:
        return None


def process_batch(t: Tables, requests: DataFrame, out: str, batch_id: int) -> None:
    """Admit one micro-batch of checkout requests on top of the batch before it."""
    spark = t.spark
    if _commit_of(spark, out, batch_id) is not None:
        return
    here, before = f"{out}/batch={batch_id}", f"{out}/batch={batch_id - 1}"
    last = _commit_of(spark, out, batch_id - 1)
    requests = stage(requests, f"{here}/_staged/log")  # read several times; the stream's own work is done once
    tables, changed = {"pos_requests": requests}, None
    if last is not None:
        changed = spark.read.parquet(f"{before}/stock")
        tables["inventory"] = (t.inventory.join(changed.withColumnRenamed("stock_qty", "_now"), "id", "left")
                               .withColumn("stock_qty", F.coalesce("_now", "stock_qty")).drop("_now"))
        for name in NUMBERED:  # checkout only asks these tables for their highest id
            row = tuple(last[name] if f.name == "id" else None for f in SCHEMAS[name].fields)
            tables[name] = spark.createDataFrame([row], SCHEMAS[name])
    bt = t.with_tables(**tables)
    outputs = checkout.checkout(bt, f"{here}/_staged")
    outputs.pop("inventory")
    changes = outputs.pop("inventory_changes")
    for name, df in outputs.items():
        df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{here}/{name}")
    rejected = spark.read.parquet(f"{here}/results").filter("status = 'rejected'").select("seq", "reason", "batch_id")
    rejected.join(requests, "seq").write.mode("overwrite").parquet(f"{here}/rejects")
    stock = changes if changed is None else changed.join(changes, "id", "left_anti").unionByName(changes)
    stock.write.mode("overwrite").parquet(f"{here}/stock")
    highest = [F.greatest(F.lit(bt.table(name).agg(F.max("id")).first()[0] or 0),
                          F.lit(spark.read.parquet(f"{here}/{name}").agg(F.max("id")).first()[0] or 0)).cast("long").alias(name)
               for name in NUMBERED]
    spark.range(1).select(*highest).write.mode("overwrite").parquet(f"{here}/commit")


def run_checkout_stream(spark: SparkSession, t: Tables, log_pattern: str, out: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Run checkout over the request log files available now, then stop; return all results."""
    reader = spark.readStream.schema(SCHEMAS["pos_requests"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(log_pattern).filter(F.col("kind") == "checkout").dropDuplicates(["seq"])
    with with_state_store(spark):
        query = (stream.writeStream.foreachBatch(lambda df, bid: process_batch(t, df, out, bid))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    return results(spark, out)


def results(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.parquet(f"{out}/batch=*/results")
    return rows.drop("batch_id")
