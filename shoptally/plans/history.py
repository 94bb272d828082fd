"""Sales and refund history, receipt lookups and exports.

A staff member's display name is ``coalesce(full_name, username)``. Cost
columns are never exposed here: receipts and return lookups carry prices only.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from shoptally.functions.calendar import DEFAULT_TZ, day_bounds, in_half_open
from shoptally.functions.text import WHITE_SPACE, display_name
from shoptally.operators.topk import top_k_per_group
from shoptally.sources.tables import Tables

ITEM = StructType([StructField("id", LongType()), StructField("variant_id", LongType()),
                   StructField("sku", StringType()), StructField("size", StringType()),
                   StructField("color", StringType()), StructField("product_name", StringType()),
                   StructField("quantity", IntegerType()), StructField("unit_price", DecimalType(10, 2)),
                   StructField("total_price", DecimalType(10, 2))])


def staff_names(t: Tables, id_alias: str, name_alias: str) -> DataFrame:
    return t.staff.select(F.col("id").alias(id_alias),
                          display_name(F.col("full_name"), F.col("username")).alias(name_alias))


def branch_names(t: Tables) -> DataFrame:
    return t.branches.select(F.col("id").alias("branch_id"), "branch_name")


def line_counts(t: Tables, receipt_ids: DataFrame) -> DataFrame:
    """Distinct line ids per receipt, for the given receipts only."""
    return (t.receipt_lines.select("sale_id", "id")
            .join(receipt_ids.select(F.col("id").alias("sale_id")), "sale_id", "left_semi")
            .groupBy("sale_id").agg(F.count_distinct("id").alias("item_count")))


def of_branch_and_days(df: DataFrame, at: str, branch_id: int | None = None, on: date | None = None,
                       start: date | None = None, end: date | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Rows of one branch, of one local date and of an inclusive range of local dates
    (open at either end), as far as given. Dates become bounds on the instant ``at``."""
    if branch_id is not None:
        df = df.filter(F.col("branch_id") == branch_id)
    for first, last in ((on, on), (start, end)):
        if first or last:
            df = df.filter(in_half_open(at, *day_bounds(first or date(1900, 1, 1), last or date(9000, 1, 1), tz)))
    return df


def sales_history(t: Tables, limit: int = 500, branch_id: int | None = None, on: date | None = None,
                  start: date | None = None, end: date | None = None) -> DataFrame:
    """Each branch's newest receipts (NULL dates last, ties by id) with branch and
    cashier names and line counts; rank 1 is the newest of the branch and days asked for."""
    limit = max(limit, 1)
    r = of_branch_and_days(t.receipts, "sale_date", branch_id, on, start, end).filter(F.col("branch_id").isNotNull())
    top = top_k_per_group(r, ["branch_id"], [F.desc_nulls_last("sale_date"), F.desc("id")], limit)
    counts = line_counts(t, top.select("id"))
    return (top.join(branch_names(t), "branch_id", "left")
            .join(staff_names(t, "cashier_id", "_cashier"), "cashier_id", "left")
            .join(counts, top["id"] == counts["sale_id"], "left")
            .select("branch_id", F.col("rank").cast("int"), "id", "receipt_number", "sale_date", "branch_name",
                    F.coalesce("_cashier", F.lit("N/A")).alias("cashier_name"),
                    F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"),
                    F.coalesce("subtotal", "total_amount").alias("subtotal"),
                    F.coalesce("discount_amount", F.lit(0).cast("decimal(10,2)")).alias("discount_amount"),
                    "total_amount", F.coalesce("payment_method", F.lit("cash")).alias("payment_method")))


def receipt_documents(t: Tables) -> DataFrame:
    """Every receipt as one nested document with branch, cashier, discount and
    item details. Lines are listed once each, by id; no cost appears."""
    prods = t.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    variants = (t.product_variants.select(F.col("id").alias("variant_id"), "product_id", "sku", "size", "color")
                .join(prods, "product_id", "left"))
    lines = (t.receipt_lines.select("id", "sale_id", "variant_id", "quantity", "unit_price", "total_price")
             .join(variants, "variant_id", "left"))
    # Repeated copies of a line are identical, so they collapse inside the
    # per-receipt grouping (array_distinct) without a separate shuffle by id.
    items = (lines.groupBy("sale_id")
             .agg(F.sort_array(F.array_distinct(F.collect_list(
                 F.struct("id", "variant_id", "sku", "size", "color", "product_name", "quantity", "unit_price",
                          "total_price")))).alias("items")))
    b = t.branches.select(F.col("id").alias("branch_id"), "branch_name", F.col("address").alias("branch_address"),
                          F.col("phone").alias("branch_phone"))
    d = t.discounts.select(F.col("id").alias("discount_id"), F.col("name").alias("discount_name"))
    r = t.receipts
    return (r.join(b, "branch_id", "left").join(staff_names(t, "cashier_id", "cashier_name"), "cashier_id", "left")
            .join(d, "discount_id", "left").join(items, r["id"] == items["sale_id"], "left")
            .select("id", "receipt_number", "sale_date", "branch_id", "branch_name", "branch_address",
                    "branch_phone", "cashier_name", "discount_name", "subtotal", "discount_amount", "total_amount",
                    "payment_method", "amount_tendered", "change_amount", "note",
                    F.coalesce("items", F.array().cast(ArrayType(ITEM))).alias("items")))


def export_json(df: DataFrame, path: str) -> str:
    """Write a DataFrame, nested columns included, as gzipped JSON lines to a new folder."""
    (df.write.mode("errorifexists")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("ignoreNullFields", "false").option("compression", "gzip")
     .json(path))
    return path


def returnable_items(t: Tables) -> DataFrame:
    """Per sale line of an existing receipt: units already returned and units
    still returnable (not clamped; old data may be negative)."""
    returned = t.refund_lines.groupBy("sale_item_id").agg(F.sum("quantity").alias("_ret"))
    r = t.receipts.select(F.col("id").alias("sale_id"), "receipt_number")
    lines = t.receipt_lines.join(r, "sale_id").dropDuplicates(["sale_id", "id"])
    return (lines.join(returned, lines["id"] == returned["sale_item_id"], "left")
            .select(F.col("id").alias("sale_item_id"), "sale_id", "receipt_number", "variant_id", "quantity",
                    "unit_price", F.coalesce("_ret", F.lit(0)).cast("long").alias("already_returned"),
                    (F.col("quantity") - F.coalesce("_ret", F.lit(0))).cast("long").alias("returnable_qty")))


def search_receipts(t: Tables, q: str, limit: int = 20, branch_id: int | None = None) -> DataFrame:
    """Newest receipts whose number contains ``q`` (trimmed), ignoring case;
    % and _ in ``q`` act as wildcards. Under 2 characters gives no rows. With a
    ``branch_id``, as for cashiers, only that branch's receipts count."""
    text = q.strip(" \t\n\r\x0b\x0c") if isinstance(q, str) else ""
    r = t.receipts
    if len(text) < 2:
        r = r.limit(0)
    if branch_id is not None:
        r = r.filter(F.col("branch_id") == F.lit(branch_id))
    hits = r.filter(F.col("receipt_number").ilike(f"%{text}%"))
    top = hits.orderBy(F.desc_nulls_last("sale_date"), F.desc("id")).limit(limit)
    return (top.join(branch_names(t), "branch_id", "left")
            .select("id", "receipt_number", "sale_date", "total_amount", "branch_name"))


def return_history(t: Tables, limit: int = 1000, branch_id: int | None = None, on: date | None = None,
                   start: date | None = None, end: date | None = None, text: str | None = None) -> DataFrame:
    """Each branch's newest refunds with the original receipt number, names and line counts.

    Optional filters: branch, local days, and a text found in the return's or the
    original receipt's number, trimmed and ignoring case.
    """
    limit = max(limit, 1)
    refunds = of_branch_and_days(t.refunds, "created_at", branch_id, on, start, end)
    wanted = (text or "").strip(WHITE_SPACE).lower()
    if wanted:
        numbers = t.receipts.select(F.col("id").alias("original_sale_id"), F.col("receipt_number").alias("_number"))
        refunds = (refunds.join(numbers, "original_sale_id", "left")
                   .filter(F.lower("return_number").contains(wanted) | F.lower("_number").contains(wanted)).drop("_number"))
    top = top_k_per_group(refunds, ["branch_id"], [F.desc_nulls_last("created_at"), F.desc("id")], limit)
    counts = (t.refund_lines.join(top.select(F.col("id").alias("return_id")), "return_id", "left_semi")
              .groupBy("return_id").agg(F.count(F.lit(1)).alias("item_count")))
    orig = t.receipts.select(F.col("id").alias("original_sale_id"), F.col("receipt_number").alias("original_receipt_number"))
    return (top.join(orig, "original_sale_id", "left").join(branch_names(t), "branch_id", "left")
            .join(staff_names(t, "processed_by", "processed_by_name"), "processed_by", "left")
            .join(counts, top["id"] == counts["return_id"], "left")
            .select("branch_id", F.col("rank").cast("int"), "id", "return_number", "original_sale_id",
                    "original_receipt_number", "branch_name", "processed_by_name", "refund_amount", "refund_method",
                    "reason", "created_at", F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count")))

