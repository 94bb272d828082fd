"""Fact-table building blocks shared by the reports.

Receipts and refunds are filtered on their raw instant columns, so the
filters reach the Parquet scan. Receipt lines may hold identical repeated
rows; they are collapsed right after the join that brings them to their
receipt, where the data is already clustered by ``sale_id``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.functions import money
from shoptally.functions.calendar import DEFAULT_TZ, in_closed, in_half_open, local_day
from shoptally.operators.width import dealt, tasks_for
from shoptally.sources.tables import Tables


def receipts_between(t: Tables, lo: datetime, hi: datetime, closed: bool = True) -> DataFrame:
    cond = in_closed("sale_date", lo, hi) if closed else in_half_open("sale_date", lo, hi)
    return t.receipts.filter(cond)


def refunds_between(t: Tables, lo: datetime, hi: datetime, closed: bool = True) -> DataFrame:
    cond = in_closed("created_at", lo, hi) if closed else in_half_open("created_at", lo, hi)
    return t.refunds.filter(cond)


def distinct_lines(t: Tables) -> DataFrame:
    """Receipt lines with identical repeated rows collapsed (rows equal in id are copies)."""
    return t.receipt_lines.dropDuplicates(["id"])


def lines_by_sale(t: Tables) -> DataFrame:
    """Receipt lines dealt by ``sale_id`` over enough tasks for their number; joins and groupings by sale keep that."""
    return dealt(t.receipt_lines, tasks_for(t.receipt_lines), "sale_id")


def lines_of(t: Tables, receipts: DataFrame, receipt_cols: list[str]) -> DataFrame:
    """Distinct lines of the given receipts, with the named receipt columns.

    Lines are clustered by ``sale_id`` for the join; the following de-duplication on
    (sale_id, id) is satisfied by that clustering and adds no shuffle.
    """
    r = receipts.select(F.col("id").alias("sale_id"), *receipt_cols)
    return (lines_by_sale(t).join(r, "sale_id")
            .dropDuplicates(["sale_id", "id"]))


def refund_line_counts(t: Tables) -> DataFrame:
    return t.refund_lines.groupBy("return_id").agg(F.count(F.lit(1)).alias("n_lines"))


def refunds_with_multiplier(t: Tables, refunds: DataFrame) -> DataFrame:
    """Refunds with ``counted`` = refund_amount * max(1, its number of lines).

    This is the figure the profit reports use: the header amount is counted
    once per line. Pass ``refunds_once`` to the reports for the plain sum.
    """
    counts = refund_line_counts(t)
    return (refunds.join(counts, refunds["id"] == counts["return_id"], "left")
            .drop("return_id")
            .withColumn("n_lines", F.coalesce(F.col("n_lines"), F.lit(0)))
            .withColumn("counted", money.amount("refund_amount") *
                        F.greatest(F.col("n_lines"), F.lit(1)).cast("decimal(10,0)")))


def refund_lines_of(t: Tables, refunds: DataFrame, refund_cols: list[str]) -> DataFrame:
    r = refunds.select(F.col("id").alias("return_id"), *refund_cols)
    return t.refund_lines.join(r, "return_id")


def refund_lines_with_variant(t: Tables, refund_lines: DataFrame) -> DataFrame:
    """Refund lines with the variant of the sale line they name.

    The join runs before collapsing repeated sale lines, and the collapse is on
    the (unique) refund line id, so when the refund lines are few Spark can
    broadcast them and the sale lines are scanned but never shuffled. Otherwise the
    sale lines follow the refund lines to as many tasks as their number needs.
    """
    sale_lines = t.receipt_lines.select(F.col("id").alias("sale_item_id"), "variant_id")
    return (dealt(refund_lines, tasks_for(t.receipt_lines), "sale_item_id").join(sale_lines, "sale_item_id")
            .dropDuplicates(["id"]))


def line_cost(qty: str = "quantity", cost: str = "unit_cost"):
    """unit_cost * quantity where the cost is known, else 0."""
    return F.coalesce(F.col(cost) * F.col(qty), F.lit(0).cast("decimal(21,2)"))


def line_value(qty: str = "quantity", price: str = "unit_price"):
    return F.coalesce(F.col(price) * F.col(qty), F.lit(0).cast("decimal(21,2)"))


def sale_day(tz: str = DEFAULT_TZ):
    return local_day("sale_date", tz)


def refund_day(tz: str = DEFAULT_TZ):
    return local_day("created_at", tz)
