"""Dimension listings: branches, staff, categories, discounts and roles, and
row scoping of receipts by the sales-history policy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptally.functions import money
from shoptally.functions.calendar import in_closed, rolling_bounds
from shoptally.plans.catalog import active_stock, live_variants, threshold
from shoptally.sources.schemas import SUM_MONEY
from shoptally.sources.tables import Tables

# The fixed roles of the point-of-sale system, by id.
ROLES = [(1, "Owner"), (2, "Manager"), (3, "Cashier")]
OWNER, MANAGER, CASHIER = 1, 2, 3


def role_list(spark: SparkSession) -> DataFrame:
    """Roles by id."""
    return spark.createDataFrame(ROLES, "id bigint, role_name string").orderBy("id")


def role_name(role_id):
    expr = F.lit(None).cast("string")
    for rid, name in reversed(ROLES):
        expr = F.when(role_id == F.lit(rid), F.lit(name)).otherwise(expr)
    return expr


def branch_directory(t: Tables) -> DataFrame:
    """All branches by id: blanks for missing contact text, NULL flags as active,
    and the number of staff (active or not) assigned to each."""
    staff = (t.staff.filter(F.col("branch_id").isNotNull()).groupBy("branch_id")
             .agg(F.count_distinct("id").alias("staff_count")))
    b = t.branches
    return (b.join(staff, b["id"] == staff["branch_id"], "left")
            .select("id", "branch_name", F.coalesce("address", F.lit("")).alias("address"),
                    F.coalesce("phone", F.lit("")).alias("phone"),
                    F.coalesce("receipt_prefix", F.lit("")).alias("receipt_prefix"),
                    F.coalesce("is_active", F.lit(True)).alias("is_active"), "created_at",
                    F.coalesce("staff_count", F.lit(0)).cast("long").alias("staff_count"))
            .orderBy("id"))


def staff_directory(t: Tables) -> DataFrame:
    """Staff with a known role, with role and branch names, newest first."""
    s = t.staff.filter(F.col("role_id").isin(*[r for r, _ in ROLES]))
    b = t.branches.select(F.col("id").alias("branch_id"), "branch_name")
    return (s.join(b, "branch_id", "left")
            .select("id", "username", "full_name", role_name(F.col("role_id")).alias("role_name"), "branch_id",
                    "branch_name", "is_active", "created_at")
            .orderBy(F.desc_nulls_last("created_at"), F.asc("id")))


def category_list(t: Tables) -> DataFrame:
    """Active categories as a flat list: by parent id with roots last, then name
    (binary order), then id; ``position`` numbers that order.

    Categories are a bounded dimension, so one ordered window over them is cheap.
    """
    c = t.categories.filter(F.col("is_active") == F.lit(True))
    w = Window.orderBy(F.asc_nulls_last("parent_id"), F.asc("name"), F.asc("id"))
    return (c.withColumn("position", F.row_number().over(w).cast("int"))
            .select("position", "id", "name", "parent_id", "size_chart_json", "size_chart_image", "created_at"))


def discount_list(t: Tables, active_only: bool = True) -> DataFrame:
    """Active discounts by name, or all discounts newest first."""
    d = t.discounts
    cols = ["id", "name", "type", "value", "min_amount", "is_active", "created_at"]
    if active_only:
        return d.filter(F.col("is_active") == F.lit(True)).select(*cols).orderBy("name", "id")
    return d.select(*cols).orderBy(F.desc_nulls_last("created_at"), F.asc("id"))


def scope_receipts(receipts: DataFrame, role_id: int | None, branch_id: int | None) -> DataFrame:
    """The receipts one principal may see under the sales-history policy.

    Owners (and the Admin synonym, passed as role 1) see every receipt;
    managers and cashiers their own branch; a branch-scoped user with no
    branch, or an unknown role, sees nothing.
    """
    if role_id == OWNER:
        return receipts
    if role_id in (MANAGER, CASHIER) and branch_id is not None:
        return receipts.filter(F.col("branch_id") == F.lit(branch_id))
    return receipts.limit(0)


def visible_receipts_by_staff(t: Tables) -> DataFrame:
    """For every staff member, how many receipts the sales-history policy lets them see."""
    per_branch = t.receipts.groupBy("branch_id").agg(F.count(F.lit(1)).alias("_n"))
    everything = t.receipts.agg(F.count(F.lit(1)).alias("_all"))
    s = t.staff.select(F.col("id").alias("staff_id"), "role_id", "branch_id")
    joined = (s.join(per_branch, "branch_id", "left").crossJoin(F.broadcast(everything)))
    visible = (F.when(F.col("role_id") == F.lit(OWNER), F.col("_all"))
               .when(F.col("role_id").isin(MANAGER, CASHIER) & F.col("branch_id").isNotNull(),
                     F.coalesce("_n", F.lit(0)))
               .otherwise(F.lit(0)))
    return joined.select("staff_id", "role_id", visible.cast("long").alias("visible_receipts"))


def staff_dashboards(t: Tables, as_of: datetime, days: int = 30) -> DataFrame:
    """Per staff member, the report, stock and lookup figures that role and branch let them see.

    Reports: owners see every row, managers their own branch, cashiers nothing.
    Lookups: owners and managers see every row, cashiers their own branch. What is
    denied is NULL; someone limited to a branch but without one sees 0.
    """
    lo, hi = rolling_bounds(as_of, days)
    sales = t.receipts.select("branch_id", F.when(in_closed("sale_date", lo, hi), money.amount("total_amount")).alias("revenue"),
                              F.lit(1).alias("receipt"))
    rets = t.refunds.filter(in_closed("created_at", lo, hi)).select("branch_id", (-money.amount("refund_amount")).alias("revenue"))
    stock = (active_stock(t).join(live_variants(t).select("variant_id"), "variant_id", "left_semi")
             .select("branch_id", F.col("stock_qty").alias("units"), (F.col("stock_qty") <= threshold()).cast("int").alias("low")))
    # The rollup adds one row for all branches to those of each branch.
    sums = (sales.unionByName(rets, allowMissingColumns=True).unionByName(stock, allowMissingColumns=True)
            .rollup("branch_id").agg(F.grouping("branch_id").alias("everything"), money.total("revenue").alias("revenue"),
                                     *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("units", "low", "receipt")]))
    figures = F.struct("revenue", "units", "low", "receipt")
    own = sums.filter("everything = 0 and branch_id is not null").select("branch_id", figures.alias("own"))
    whole = sums.filter("everything = 1").select(figures.alias("whole"))

    def seen(figure: str, all_rows: list[int], own_branch: list[int]) -> Column:
        return (F.when(F.col("role_id").isin(all_rows), F.coalesce(f"whole.{figure}", F.lit(0)))
                .when(F.col("role_id").isin(own_branch), F.coalesce(f"own.{figure}", F.lit(0))))

    reports, lookups = ([OWNER], [MANAGER]), ([OWNER, MANAGER], [CASHIER])
    return (t.staff.select(F.col("id").alias("staff_id"), "role_id", "branch_id").join(own, "branch_id", "left")
            .join(F.broadcast(whole), F.lit(True), "left")  # one row
            .select("staff_id", "role_id", "branch_id", seen("revenue", *reports).cast(SUM_MONEY).alias("revenue_30d"),
                    seen("units", *reports).alias("stock_units"), seen("low", *reports).alias("low_stock"),
                    seen("receipt", *lookups).alias("receipts_found"), seen("units", *lookups).alias("lookup_units")))
