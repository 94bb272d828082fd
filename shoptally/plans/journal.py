"""The journal of sales and refunds: one list per branch and local day, with running takings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptally.functions import money
from shoptally.functions.calendar import DEFAULT_TZ, local_day
from shoptally.functions.text import WHITE_SPACE
from shoptally.plans.history import of_branch_and_days, staff_names
from shoptally.sources.schemas import MONEY, SUM_MONEY
from shoptally.sources.tables import Tables


def branch_journal(t: Tables, branch_id: int | None = None, on: date | None = None, start: date | None = None,
                   end: date | None = None, text: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Sales and refunds in order of time, numbered and summed up within each branch and local day.

    All filters are optional and combine: a branch, one local date, an inclusive
    range of local dates (open at either end) and a text found in the document's
    or the original receipt's number, ignoring case. They choose entries and never
    change their numbers or running totals. Branch and dates cut whole days, so
    they are applied to the scans.
    """
    def chosen(df: DataFrame, at: str) -> DataFrame:
        return of_branch_and_days(df.filter(F.col(at).isNotNull()), at, branch_id, on, start, end, tz)

    sales = chosen(t.receipts, "sale_date").select(
        F.lit("sale").alias("kind"), F.col("id").alias("document_id"), "branch_id", F.col("sale_date").alias("at"),
        F.col("receipt_number").alias("number"), F.lit(None).cast("string").alias("original_number"),
        F.col("cashier_id").alias("staff_id"), F.col("payment_method").alias("method"), F.col("total_amount").alias("amount"))
    originals = t.receipts.select(F.col("id").alias("original_sale_id"), F.col("receipt_number").alias("original_number"))
    refunds = chosen(t.refunds, "created_at").join(originals, "original_sale_id", "left").select(
        F.lit("refund").alias("kind"), F.col("id").alias("document_id"), "branch_id", F.col("created_at").alias("at"),
        F.col("return_number").alias("number"), "original_number", F.col("processed_by").alias("staff_id"),
        F.col("refund_method").alias("method"), (-F.col("refund_amount")).cast(MONEY).alias("amount"))
    day = Window.partitionBy("branch_id", "day").orderBy("at", F.desc("kind"), "document_id")
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    entries = (sales.unionByName(refunds).withColumn("day", local_day("at", tz))
               .withColumn("entry_no", F.row_number().over(day).cast("long"))
               .withColumn("running_total", F.sum(money.amount("amount")).over(so_far).cast(SUM_MONEY)))
    wanted = (text or "").strip(WHITE_SPACE).lower()
    if wanted:
        entries = entries.filter(F.lower("number").contains(wanted) | F.lower("original_number").contains(wanted))
    return (entries.join(staff_names(t, "staff_id", "staff_name"), "staff_id", "left")
            .select("kind", "document_id", "branch_id", "day", "entry_no", "at", "number", "original_number", "staff_name",
                    F.coalesce("method", F.lit("cash")).alias("method"), "amount", "running_total"))
