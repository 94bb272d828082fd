"""Revenue and profit reports, net of refunds, by local business day.

Refunds count on the local day they were made, not on the sale's day. Report
windows are either a rolling window ``as_of - days <= instant <= as_of`` or an
inclusive range of local days; both are turned into bounds on the raw instant
columns so that the Parquet scan skips what lies outside.

Three profit reports (``profit_summary``, ``profit_by_branch``,
``profit_trend``) count a refund's header amount once per refund line, as the
point-of-sale system they mirror does. ``refunds_once=True`` gives the plain
figure instead.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.functions import money
from shoptally.functions.calendar import (DEFAULT_TZ, day_bounds, local_date_of, local_day,
                                          rolling_bounds)
from shoptally.plans import facts
from shoptally.sources.schemas import SUM_MONEY
from shoptally.sources.tables import Tables


def _days(days: int | None, default: int) -> int:
    if days is None or days == 0:
        return default
    if days < 0:
        raise ValueError("days must not be negative")
    return days


def _limit(limit: int | None, default: int) -> int:
    if limit is None or limit == 0:
        return default
    if limit < 0:
        raise ValueError("limit must not be negative")
    return limit


def _branch_filter(df: DataFrame, branch: int | None, col: str = "branch_id") -> DataFrame:
    return df if branch is None else df.filter(F.col(col) == F.lit(branch))


def _summary_measures(receipts: DataFrame, refunds: DataFrame) -> DataFrame:
    """The daily-summary measures in one aggregate over the union of sales and refunds."""
    sales = receipts.select(F.lit(1).alias("is_sale"), money.amount("total_amount").alias("total"),
                            money.amount("discount_amount").alias("discount"),
                            money.zero().alias("refund"))
    rets = refunds.select(F.lit(0).alias("is_sale"), money.zero().alias("total"),
                          money.zero().alias("discount"), money.amount("refund_amount").alias("refund"))
    agg = sales.unionByName(rets).agg(
        F.coalesce(F.sum("is_sale"), F.lit(0)).cast("long").alias("total_transactions"),
        money.total("total").alias("sales_total"),
        money.total("discount").alias("total_discounts"),
        money.total("refund").alias("total_returns"))
    return agg.select(
        "total_transactions",
        (F.col("sales_total") - F.col("total_returns")).cast(SUM_MONEY).alias("total_revenue"),
        F.col("total_discounts").cast(SUM_MONEY),
        money.mean_half_up(F.col("sales_total"), F.col("total_transactions")).alias("avg_sale"),
        F.col("total_returns").cast(SUM_MONEY))


def daily_summary(t: Tables, as_of: datetime, branch: int | None = None,
                  tz: str = DEFAULT_TZ) -> DataFrame:
    """Today's totals at ``as_of``: one row, zeros when empty.

    total_transactions, total_revenue (sales minus today's refunds),
    total_discounts, avg_sale (before refunds) and total_returns.
    """
    today = local_date_of(as_of, tz)
    lo, hi = day_bounds(today, today, tz)
    r = _branch_filter(facts.receipts_between(t, lo, hi, closed=False), branch)
    f = _branch_filter(facts.refunds_between(t, lo, hi, closed=False), branch)
    return _summary_measures(r, f)


def date_range_summary(t: Tables, start: date, end: date, branch: int | None = None,
                       tz: str = DEFAULT_TZ) -> DataFrame:
    """The daily-summary measures over local days ``start``..``end`` inclusive.

    A range that starts after it ends raises ``ValueError``.
    """
    lo, hi = day_bounds(start, end, tz)
    r = _branch_filter(facts.receipts_between(t, lo, hi, closed=False), branch)
    f = _branch_filter(facts.refunds_between(t, lo, hi, closed=False), branch)
    return _summary_measures(r, f)


def _signed_daily(receipts: DataFrame, refunds: DataFrame, tz: str) -> DataFrame:
    sales = receipts.select(local_day("sale_date", tz).alias("date"),
                            money.amount("total_amount").alias("revenue"), F.lit(1).alias("txn"))
    rets = refunds.select(local_day("created_at", tz).alias("date"),
                          (-money.amount("refund_amount")).alias("revenue"), F.lit(0).alias("txn"))
    return sales.unionByName(rets)


def revenue_by_period(t: Tables, as_of: datetime, days: int | None = 7, branch: int | None = None,
                      tz: str = DEFAULT_TZ) -> DataFrame:
    """Net revenue and transactions per local day over ``as_of - days .. as_of``.

    Days with only refunds have negative revenue and 0 transactions; idle
    days are absent. The first day is partial, so up to ``days + 1`` rows.
    """
    lo, hi = rolling_bounds(as_of, _days(days, 7), tz)
    r = _branch_filter(facts.receipts_between(t, lo, hi), branch)
    f = _branch_filter(facts.refunds_between(t, lo, hi), branch)
    return (_signed_daily(r, f, tz).groupBy("date")
            .agg(F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
                 F.sum("txn").cast("long").alias("transactions")))


def date_range_daily(t: Tables, start: date, end: date, branch: int | None = None,
                     tz: str = DEFAULT_TZ) -> DataFrame:
    """Net revenue and transactions per local day in a range, only for days with sales."""
    lo, hi = day_bounds(start, end, tz)
    r = _branch_filter(facts.receipts_between(t, lo, hi, closed=False), branch)
    f = _branch_filter(facts.refunds_between(t, lo, hi, closed=False), branch)
    return (_signed_daily(r, f, tz).groupBy("date")
            .agg(F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
                 F.sum("txn").cast("long").alias("transactions"))
            .filter(F.col("transactions") > 0))


def daily_branch_revenue(t: Tables, tz: str = DEFAULT_TZ) -> DataFrame:
    """The daily-summary measures for every (branch, local day) of the whole history."""
    sales = t.receipts.filter(F.col("sale_date").isNotNull()).select(
        "branch_id", local_day("sale_date", tz).alias("day"), F.lit(1).alias("txn"),
        money.amount("total_amount").alias("total"), money.amount("discount_amount").alias("discount"),
        money.zero().alias("refund"))
    rets = t.refunds.filter(F.col("created_at").isNotNull()).select(
        "branch_id", local_day("created_at", tz).alias("day"), F.lit(0).alias("txn"),
        money.zero().alias("total"), money.zero().alias("discount"),
        money.amount("refund_amount").alias("refund"))
    return daily_measures(sales.unionByName(rets))


def daily_measures(signed: DataFrame) -> DataFrame:
    """Aggregate (branch_id, day, txn, total, discount, refund) rows into daily totals."""
    return (signed.groupBy("branch_id", "day")
            .agg(F.sum("txn").cast("long").alias("transactions"),
                 F.sum("total").alias("_t"), F.sum("discount").alias("_d"), F.sum("refund").alias("_r"))
            .select("branch_id", "day", "transactions",
                    (F.col("_t") - F.col("_r")).cast(SUM_MONEY).alias("revenue"),
                    F.col("_d").cast(SUM_MONEY).alias("discounts"),
                    F.col("_r").cast(SUM_MONEY).alias("returns")))


def _sold_and_returned(t: Tables, lo: datetime, hi: datetime, branch: int | None) -> tuple[DataFrame, DataFrame]:
    """Per-variant sold and returned measures in a window.

    Sold lines belong to receipts in the window; returned lines belong to
    refunds in the window and are attributed to the variant of the sale line
    they name.
    """
    r = _branch_filter(facts.receipts_between(t, lo, hi), branch)
    sold = (facts.lines_of(t, r, []).groupBy("variant_id")
            .agg(F.sum("quantity").cast("long").alias("sold_qty"),
                 F.sum(facts.line_value()).alias("sold_value"),
                 F.sum(facts.line_cost()).alias("sold_cost")))
    f = _branch_filter(facts.refunds_between(t, lo, hi), branch)
    returned = (facts.refund_lines_with_variant(t, facts.refund_lines_of(t, f, []))
                .groupBy("variant_id")
                .agg(F.sum("quantity").cast("long").alias("ret_qty"),
                     F.sum(facts.line_value()).alias("ret_value"),
                     F.sum(facts.line_cost()).alias("ret_cost")))
    return sold, returned


def _variant_dims(t: Tables) -> DataFrame:
    p = t.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                          F.col("category_id"))
    return (t.product_variants.select(F.col("id").alias("variant_id"), "product_id", "sku", "size", "color")
            .join(p, "product_id"))


def _net(sold: DataFrame, returned: DataFrame) -> DataFrame:
    z = F.lit(0).cast("decimal(21,2)")
    return (sold.join(returned, "variant_id", "left")
            .withColumn("ret_qty", F.coalesce("ret_qty", F.lit(0)))
            .withColumn("ret_value", F.coalesce("ret_value", z))
            .withColumn("ret_cost", F.coalesce("ret_cost", z)))


def top_products(t: Tables, as_of: datetime, days: int | None = 30, limit: int | None = 10,
                 branch: int | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Top variants by units sold net of returns, before discounts.

    Variants that were only returned are absent. Ties break on variant id.
    """
    lo, hi = rolling_bounds(as_of, _days(days, 30), tz)
    sold, returned = _sold_and_returned(t, lo, hi, branch)
    net = _net(sold, returned).join(_variant_dims(t), "variant_id")
    out = net.select(
        "variant_id", "product_name", "sku", "size", "color",
        (F.col("sold_qty") - F.col("ret_qty")).cast("long").alias("total_sold"),
        (F.col("sold_value") - F.col("ret_value")).cast(SUM_MONEY).alias("total_revenue"))
    return out.orderBy(F.desc("total_sold"), F.asc("variant_id")).limit(_limit(limit, 10))


def _profit_cols(revenue, cogs):
    profit = (revenue - cogs).cast(SUM_MONEY)
    return [revenue.cast(SUM_MONEY).alias("total_revenue"), cogs.cast(SUM_MONEY).alias("total_cogs"),
            profit.alias("gross_profit"), money.margin_pct(profit, revenue.cast(SUM_MONEY)).alias("margin_pct")]


def profit_by_product(t: Tables, as_of: datetime, days: int | None = 30, limit: int | None = 50,
                      branch: int | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Top variants by gross profit; ``total_sold`` is gross, money is net of returns."""
    lo, hi = rolling_bounds(as_of, _days(days, 30), tz)
    sold, returned = _sold_and_returned(t, lo, hi, branch)
    net = _net(sold, returned).join(_variant_dims(t), "variant_id")
    out = net.select("variant_id", "product_name", "sku", "size", "color",
                     F.col("sold_qty").cast("long").alias("total_sold"),
                     *_profit_cols(F.col("sold_value") - F.col("ret_value"),
                                   F.col("sold_cost") - F.col("ret_cost")))
    return out.orderBy(F.desc("gross_profit"), F.asc("variant_id")).limit(_limit(limit, 50))


def profit_by_category(t: Tables, as_of: datetime, days: int | None = 30, branch: int | None = None,
                       tz: str = DEFAULT_TZ) -> DataFrame:
    """Revenue, cost and profit per product category (the product's current
    category, no roll-up); uncategorised lines and return-only categories drop out."""
    lo, hi = rolling_bounds(as_of, _days(days, 30), tz)
    sold, returned = _sold_and_returned(t, lo, hi, branch)
    cats = t.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    dims = _variant_dims(t).select("variant_id", "category_id").join(cats, "category_id")
    s = (sold.join(dims, "variant_id").groupBy("category_id", "category_name")
         .agg(F.sum("sold_qty").alias("sold_qty"), F.sum("sold_value").alias("sold_value"),
              F.sum("sold_cost").alias("sold_cost")))
    r = (returned.join(dims.select("variant_id", "category_id"), "variant_id").groupBy("category_id")
         .agg(F.sum("ret_value").alias("ret_value"), F.sum("ret_cost").alias("ret_cost")))
    z = F.lit(0).cast("decimal(21,2)")
    out = s.join(r, "category_id", "left").select(
        "category_id", "category_name", F.col("sold_qty").cast("long").alias("total_sold"),
        *_profit_cols(F.col("sold_value") - F.coalesce("ret_value", z),
                      F.col("sold_cost") - F.coalesce("ret_cost", z)))
    return out.orderBy(F.desc("total_revenue"), F.asc("category_id"))


def _active_branches(t: Tables) -> DataFrame:
    return t.branches.filter(F.coalesce(F.col("is_active"), F.lit(True)))


def _profit_facts(t: Tables, lo: datetime, hi: datetime, refunds_once: bool, branch: int | None,
                  tz: str, closed: bool = True) -> DataFrame:
    """Signed rows (branch_id, date, txn, revenue, cogs, missing, items) for profit reports."""
    r = _branch_filter(facts.receipts_between(t, lo, hi, closed), branch)
    f = _branch_filter(facts.refunds_between(t, lo, hi, closed), branch)
    z = money.zero()
    zc = F.lit(0).cast("decimal(21,2)")
    sales = r.select("branch_id", local_day("sale_date", tz).alias("date"), F.lit(1).alias("txn"),
                     money.amount("total_amount").alias("revenue"), zc.alias("cogs"),
                     F.lit(0).alias("missing"), F.lit(0).alias("items"))
    lines = facts.lines_of(t, r, ["branch_id", "sale_date"]).select(
        "branch_id", local_day("sale_date", tz).alias("date"), F.lit(0).alias("txn"), z.alias("revenue"),
        facts.line_cost().alias("cogs"), F.col("unit_cost").isNull().cast("int").alias("missing"),
        F.lit(1).alias("items"))
    counted = F.col("refund_amount") if refunds_once else F.col("counted")
    rf = f if refunds_once else facts.refunds_with_multiplier(t, f)
    rets = rf.select("branch_id", local_day("created_at", tz).alias("date"), F.lit(0).alias("txn"),
                     (-F.coalesce(counted, z)).alias("revenue"), zc.alias("cogs"),
                     F.lit(0).alias("missing"), F.lit(0).alias("items"))
    rlines = facts.refund_lines_of(t, f, ["branch_id", "created_at"]).select(
        "branch_id", local_day("created_at", tz).alias("date"), F.lit(0).alias("txn"), z.alias("revenue"),
        (-facts.line_cost()).alias("cogs"), F.lit(0).alias("missing"), F.lit(0).alias("items"))
    return sales.unionByName(lines).unionByName(rets).unionByName(rlines)


def profit_summary(t: Tables, start: date, end: date, branch: int | None = None,
                   refunds_once: bool = False, tz: str = DEFAULT_TZ) -> DataFrame:
    """Revenue, cost of goods, gross profit and margin over local days start..end.

    By default a refund counts once per refund line (``refunds_once=False``),
    matching the point-of-sale system; a reversed range gives zeros.
    """
    if start > end:
        lo = hi = day_bounds(start, start, tz)[0]
    else:
        lo, hi = day_bounds(start, end, tz)
    rows = _profit_facts(t, lo, hi, refunds_once, branch, tz, closed=False)
    agg = rows.agg(F.coalesce(F.sum("txn"), F.lit(0)).cast("long").alias("total_transactions"),
                   F.sum(F.when(F.col("txn") == 1, F.col("revenue"))).alias("_sales"),
                   F.sum(F.when(F.col("txn") == 0, F.col("revenue"))).alias("_rets"),
                   F.sum("cogs").alias("_cogs"),
                   F.coalesce(F.sum("missing"), F.lit(0)).cast("long").alias("items_missing_cost"),
                   F.coalesce(F.sum("items"), F.lit(0)).cast("long").alias("total_items"))
    z = F.lit(0).cast(SUM_MONEY)
    revenue = (F.coalesce("_sales", z) + F.coalesce("_rets", z)).cast(SUM_MONEY)
    cogs = F.coalesce("_cogs", z).cast(SUM_MONEY)
    profit = (revenue - cogs).cast(SUM_MONEY)
    return agg.select("total_transactions", revenue.alias("total_revenue"), cogs.alias("total_cogs"),
                      profit.alias("gross_profit"), money.margin_pct(profit, revenue).alias("margin_pct"),
                      (-F.coalesce("_rets", z)).cast(SUM_MONEY).alias("total_returns"),
                      "items_missing_cost", "total_items")


def profit_by_branch(t: Tables, as_of: datetime, days: int | None = 30, refunds_once: bool = False,
                     tz: str = DEFAULT_TZ) -> DataFrame:
    """Every active branch's net revenue, cost and profit, zero-filled."""
    lo, hi = rolling_bounds(as_of, _days(days, 30), tz)
    rows = _profit_facts(t, lo, hi, refunds_once, None, tz)
    per = rows.groupBy("branch_id").agg(F.sum("txn").alias("_txn"), F.sum("revenue").alias("_rev"),
                                        F.sum("cogs").alias("_cogs"))
    b = _active_branches(t).select(F.col("id").alias("branch_id"), "branch_name")
    z = F.lit(0).cast(SUM_MONEY)
    out = b.join(per, "branch_id", "left").select(
        "branch_id", "branch_name", F.coalesce("_txn", F.lit(0)).cast("long").alias("total_transactions"),
        *_profit_cols(F.coalesce("_rev", z), F.coalesce("_cogs", z)))
    return out.orderBy(F.desc("total_revenue"), F.asc("branch_id"))


def profit_trend(t: Tables, as_of: datetime, days: int | None = 7, branch: int | None = None,
                 refunds_once: bool = False, tz: str = DEFAULT_TZ) -> DataFrame:
    """Net revenue, cost of goods and profit per local day with a sale or a refund."""
    lo, hi = rolling_bounds(as_of, _days(days, 7), tz)
    rows = _profit_facts(t, lo, hi, refunds_once, branch, tz)
    per = rows.groupBy("date").agg(F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
                                   F.sum("cogs").cast(SUM_MONEY).alias("cogs"))
    return per.select("date", "revenue", "cogs", (F.col("revenue") - F.col("cogs")).cast(SUM_MONEY).alias("profit"))


def branch_comparison(t: Tables, as_of: datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every active branch: today's net revenue and transactions, and net revenue
    over the last 30 days, by the latter descending."""
    today = local_date_of(as_of, tz)
    t_lo, t_hi = day_bounds(today, today, tz)
    m_lo, m_hi = rolling_bounds(as_of, 30, tz)
    lo, hi = min(t_lo, m_lo), max(t_hi, m_hi)
    r = facts.receipts_between(t, lo, hi).select("branch_id", F.col("sale_date").alias("ts"),
                                                 money.amount("total_amount").alias("amt"), F.lit(1).alias("txn"))
    f = facts.refunds_between(t, lo, hi).select("branch_id", F.col("created_at").alias("ts"),
                                                (-money.amount("refund_amount")).alias("amt"), F.lit(0).alias("txn"))
    rows = r.unionByName(f)
    is_today = (F.col("ts") >= F.lit(t_lo)) & (F.col("ts") < F.lit(t_hi))
    in_month = (F.col("ts") >= F.lit(m_lo)) & (F.col("ts") <= F.lit(m_hi))
    per = rows.groupBy("branch_id").agg(
        F.sum(F.when(is_today, F.col("amt"))).alias("_today"),
        F.sum(F.when(is_today, F.col("txn"))).alias("_txn"),
        F.sum(F.when(in_month, F.col("amt"))).alias("_month"))
    z = F.lit(0).cast(SUM_MONEY)
    b = _active_branches(t).select("id", "branch_name")
    out = b.join(per, b["id"] == per["branch_id"], "left").select(
        "id", "branch_name", F.coalesce("_today", z).cast(SUM_MONEY).alias("today_revenue"),
        F.coalesce("_txn", F.lit(0)).cast("long").alias("today_transactions"),
        F.coalesce("_month", z).cast(SUM_MONEY).alias("month_revenue"))
    return out.orderBy(F.desc("month_revenue"), F.asc("id"))


def branch_stats(t: Tables, as_of: datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per branch: gross revenue and transactions today, and active low-stock rows.

    Unlike the low-stock alerts, product and variant flags are ignored here.
    """
    today = local_date_of(as_of, tz)
    lo, hi = day_bounds(today, today, tz)
    sales = (facts.receipts_between(t, lo, hi, closed=False).groupBy("branch_id")
             .agg(F.sum(money.amount("total_amount")).alias("_rev"), F.count(F.lit(1)).alias("_txn")))
    low = (t.inventory.filter((F.col("is_active") == F.lit(True)) &
                              (F.col("stock_qty") <= F.coalesce("low_stock_threshold", F.lit(5))))
           .groupBy("branch_id").agg(F.count(F.lit(1)).alias("_low")))
    b = t.branches.select(F.col("id").alias("branch_id"))
    return (b.join(sales, "branch_id", "left").join(low, "branch_id", "left")
            .select("branch_id", F.coalesce("_rev", F.lit(0)).cast(SUM_MONEY).alias("today_revenue"),
                    F.coalesce("_txn", F.lit(0)).cast("long").alias("today_transactions"),
                    F.coalesce("_low", F.lit(0)).cast("long").alias("low_stock_count")))

