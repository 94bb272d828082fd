"""Ready-to-run jobs: each takes a session and the folder holding the tables.

These bind the library's functions to the standard year-end parameters:
the as-of instant is the last second of business day 2025-12-31 in the
stores' zone (Asia/Colombo), rolling windows end there, and the half-year
range covers local days 2025-01-01 to 2025-06-30. Call the functions in
``shoptally.plans`` directly for other periods.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from shoptally.plans import (access, analytics, catalog, checkout, directory, forecast, held, history, journal, lookups,
                             masterdata, merging, quality, replay, reports, request_run, returns, stock, stock_flows)
from shoptally.session import new_run_dir, output_root, staged, stream_dir
from shoptally.streaming import checkout_stream, daily_revenue, stock_ledger
from shoptally.sources import requests, sinks
from shoptally.sources.tables import load_tables

YEAR_END = datetime(2025, 12, 31, 18, 29, 59, tzinfo=timezone.utc)
HALF_YEAR = (date(2025, 1, 1), date(2025, 6, 30))


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_summary(load_tables(spark, root), YEAR_END)


def revenue_by_period(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_period(load_tables(spark, root), YEAR_END, days=365)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products(load_tables(spark, root), YEAR_END, days=30, limit=50)


def branch_comparison(spark: SparkSession, root: str) -> DataFrame:
    return reports.branch_comparison(load_tables(spark, root), YEAR_END)


def date_range_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.date_range_summary(load_tables(spark, root), *HALF_YEAR)


def date_range_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.date_range_daily(load_tables(spark, root), *HALF_YEAR)


def profit_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.profit_summary(load_tables(spark, root), *HALF_YEAR)


def profit_by_product(spark: SparkSession, root: str) -> DataFrame:
    return reports.profit_by_product(load_tables(spark, root), YEAR_END, days=365, limit=200)


def profit_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.profit_by_category(load_tables(spark, root), YEAR_END, days=365)


def profit_by_branch(spark: SparkSession, root: str) -> DataFrame:
    return reports.profit_by_branch(load_tables(spark, root), YEAR_END, days=365)


def profit_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.profit_trend(load_tables(spark, root), YEAR_END, days=365)


def branch_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.branch_stats(load_tables(spark, root), YEAR_END)


def daily_branch_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_branch_revenue(load_tables(spark, root))


def products_by_category(spark: SparkSession, root: str) -> DataFrame:
    return catalog.products_by_category(load_tables(spark, root))


def products_carried(spark: SparkSession, root: str) -> DataFrame:
    return catalog.products_carried(load_tables(spark, root))


def variants_with_stock(spark: SparkSession, root: str) -> DataFrame:
    return catalog.variants_with_stock(load_tables(spark, root))


def variants_by_branch(spark: SparkSession, root: str) -> DataFrame:
    return catalog.variants_by_branch(load_tables(spark, root))


def product_stock_all_branches(spark: SparkSession, root: str) -> DataFrame:
    return catalog.product_stock_all_branches(load_tables(spark, root))


def product_stock_for_branch(spark: SparkSession, root: str) -> DataFrame:
    return catalog.product_stock_for_branch(load_tables(spark, root))


def product_stock_list(spark: SparkSession, root: str) -> DataFrame:
    return catalog.product_stock_list(load_tables(spark, root))


def branch_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog.branch_catalog(load_tables(spark, root))


def inventory_list(spark: SparkSession, root: str) -> DataFrame:
    return catalog.inventory_list(load_tables(spark, root))


def low_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    return catalog.low_stock_alerts(load_tables(spark, root))


def stock_valuation(spark: SparkSession, root: str) -> DataFrame:
    return catalog.stock_valuation(load_tables(spark, root))


def returnable_items(spark: SparkSession, root: str) -> DataFrame:
    return history.returnable_items(load_tables(spark, root))


def branch_directory(spark: SparkSession, root: str) -> DataFrame:
    return directory.branch_directory(load_tables(spark, root))


def staff_directory(spark: SparkSession, root: str) -> DataFrame:
    return directory.staff_directory(load_tables(spark, root))


def category_list(spark: SparkSession, root: str) -> DataFrame:
    return directory.category_list(load_tables(spark, root))


def discount_list(spark: SparkSession, root: str) -> DataFrame:
    return directory.discount_list(load_tables(spark, root))


def visible_receipts_by_staff(spark: SparkSession, root: str) -> DataFrame:
    return directory.visible_receipts_by_staff(load_tables(spark, root))


def return_rate_by_variant(spark: SparkSession, root: str) -> DataFrame:
    return analytics.return_rate_by_variant(load_tables(spark, root))


def cashier_performance(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cashier_performance(load_tables(spark, root))


def discount_usage(spark: SparkSession, root: str) -> DataFrame:
    return analytics.discount_usage(load_tables(spark, root))


def receipt_number_audit(spark: SparkSession, root: str) -> DataFrame:
    return analytics.receipt_number_audit(load_tables(spark, root))


def refund_overcount_audit(spark: SparkSession, root: str) -> DataFrame:
    return analytics.refund_overcount_audit(load_tables(spark, root))


def cash_drawer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cash_drawer_reconciliation(load_tables(spark, root))


def basket_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.basket_total_quantiles(load_tables(spark, root))


def distinct_variants_by_branch_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.distinct_variants_by_branch_month(load_tables(spark, root))


def heavy_hitter_variants(spark: SparkSession, root: str) -> DataFrame:
    return analytics.heavy_hitter_variants(load_tables(spark, root))


def refund_rate_by_branch_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.refund_rate_by_branch_month(load_tables(spark, root))


def late_upload_receipts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.late_upload_receipts(load_tables(spark, root))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    return analytics.bought_together(load_tables(spark, root))


def branch_journal(spark: SparkSession, root: str) -> DataFrame:
    return journal.branch_journal(load_tables(spark, root))


def stock_movement_balance(spark: SparkSession, root: str) -> DataFrame:
    return stock_flows.stock_movement_balance(load_tables(spark, root))


def stock_transfer_flows(spark: SparkSession, root: str) -> DataFrame:
    return stock_flows.stock_transfer_flows(load_tables(spark, root))


def stock_cover_days(spark: SparkSession, root: str) -> DataFrame:
    return stock_flows.stock_cover_days(load_tables(spark, root), YEAR_END)


def staff_dashboards(spark: SparkSession, root: str) -> DataFrame:
    return directory.staff_dashboards(load_tables(spark, root), YEAR_END)


def sales_history(spark: SparkSession, root: str) -> DataFrame:
    return history.sales_history(load_tables(spark, root), limit=500)


def return_history(spark: SparkSession, root: str) -> DataFrame:
    return history.return_history(load_tables(spark, root), limit=1000)


def search_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Receipt search for the text ' 0012 ' (trimmed before matching)."""
    return history.search_receipts(load_tables(spark, root), " 0012 ")


def export_receipt_details(spark: SparkSession, root: str) -> DataFrame:
    """Write every receipt as a JSON document and return the documents."""
    docs = staged(history.receipt_documents(load_tables(spark, root)), "receipt-documents")
    history.export_json(docs, new_run_dir(spark, "receipt_documents"))
    return docs


def ingest_requests(spark: SparkSession, root: str) -> DataFrame:
    """Type the whole request log, writing typed requests per kind and rejects."""
    t = load_tables(spark, root)
    requests.write_ingested(t, new_run_dir(spark, "ingest_requests"))
    return requests.ingest_requests(t)


def resolve_barcodes(spark: SparkSession, root: str) -> DataFrame:
    return lookups.resolve_barcodes(load_tables(spark, root))


def search_products(spark: SparkSession, root: str) -> DataFrame:
    return lookups.search_products(load_tables(spark, root))


def _write_all(frames: dict[str, DataFrame], run: str) -> None:
    sinks.write_tables(frames, run)


def stock_requests(spark: SparkSession, root: str) -> DataFrame:
    """Apply stock receipts, counts and transfers; write movements, transfers,
    the closing inventory and rejects; return one row per request."""
    run = new_run_dir(spark, "stock_requests")
    out = stock.apply_stock_requests(load_tables(spark, root), f"{run}/_fold")
    results = out.pop("results")
    results.write.parquet(f"{run}/results")
    written = spark.read.parquet(f"{run}/results")
    written.filter("status = 'rejected'").write.parquet(f"{run}/rejects")
    _write_all(out, run)
    return written


def threshold_requests(spark: SparkSession, root: str) -> DataFrame:
    """Apply threshold changes, write the new inventory snapshot, return one row per request."""
    results, inventory = stock.threshold_requests(load_tables(spark, root))
    return _persist(spark, "threshold_requests", results, inventory=inventory)


def checkout_requests(spark: SparkSession, root: str) -> DataFrame:
    """Admit checkout requests in order; write new receipts, lines, movements,
    the inventory snapshot and rejects; return one row per request."""
    run = new_run_dir(spark, "checkout_requests")
    out = checkout.checkout(load_tables(spark, root), f"{run}/_staged")
    results = out.pop("results")
    results.write.parquet(f"{run}/results")
    written = spark.read.parquet(f"{run}/results")
    written.filter("status = 'rejected'").write.parquet(f"{run}/rejects")
    _write_all(out, run)
    return written


def return_requests(spark: SparkSession, root: str) -> DataFrame:
    """Admit return requests in order; write refunds, refund lines, movements,
    the restocked inventory and rejects; return one row per request."""
    run = new_run_dir(spark, "return_requests")
    out = returns.process_returns(load_tables(spark, root), f"{run}/_staged")
    results = out.pop("results")
    results.write.parquet(f"{run}/results")
    written = spark.read.parquet(f"{run}/results")
    written.filter("status = 'rejected'").write.parquet(f"{run}/rejects")
    _write_all(out, run)
    return written


def branch_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Receipts per branch and day for the last four weeks of the year, forecast from what came before,
    beside the actual ones; also write the forecast for the four weeks that follow."""
    t = load_tables(spark, root)
    year_end = date(2025, 12, 31)
    coming = forecast.forecast_receipts(forecast.daily_receipts(t), year_end + timedelta(days=1))
    coming.write.parquet(f"{new_run_dir(spark, 'branch_sales_forecast')}/coming")
    return forecast.branch_sales_forecast(t, year_end - timedelta(days=27))


def process_request_log(spark: SparkSession, root: str) -> DataFrame:
    """Apply checkouts, returns, deliveries, counts and transfers together, in order,
    against one stock; write all new rows, the closing inventory and rejects; return
    one row per request. Fails if movements and stock do not balance."""
    run = new_run_dir(spark, "process_request_log")
    t = load_tables(spark, root)
    out = request_run.process_requests(t, f"{run}/_staged")
    written = _persist(spark, "process_request_log", out.pop("results"), **out)
    closing = stock.opening_stock(t.with_tables(inventory=out["inventory"]))
    differences = request_run.stock_differences(stock.opening_stock(t), out["stock_movements"], closing)
    if not differences.isEmpty():
        raise ValueError(f"stock movements do not balance: {differences.take(5)}")
    return written


def held_cart_requests(spark: SparkSession, root: str) -> DataFrame:
    """Park, resume and discard carts (cashiers only); write the parked-cart table."""
    results, parked = held.held_cart_requests(load_tables(spark, root))
    return _persist(spark, "held_cart_requests", results, held_sales=parked.drop("item_count"))


def held_carts_list(spark: SparkSession, root: str) -> DataFrame:
    return held.held_carts_list(load_tables(spark, root))


def _persist(spark: SparkSession, job: str, results: DataFrame, **tables: DataFrame) -> DataFrame:
    """Write the per-request results, the rejects and the named tables to a new
    run folder, and return the results as written."""
    run = new_run_dir(spark, job)
    results.write.parquet(f"{run}/results")
    written = spark.read.parquet(f"{run}/results")
    if "status" in written.columns:
        written.filter("status = 'rejected'").write.parquet(f"{run}/rejects")
    _write_all(tables, run)
    return written


def product_changes(spark: SparkSession, root: str) -> DataFrame:
    results, products = masterdata.product_changes(load_tables(spark, root))
    return _persist(spark, "product_changes", results, products=products)


def product_deactivations(spark: SparkSession, root: str) -> DataFrame:
    results, products, variants = masterdata.product_deactivations(load_tables(spark, root))
    return _persist(spark, "product_deactivations", results, products=products, product_variants=variants)


def variant_additions(spark: SparkSession, root: str) -> DataFrame:
    out = masterdata.variant_additions(load_tables(spark, root))
    return _persist(spark, "variant_additions", out.pop("results"), **out)


def variant_updates(spark: SparkSession, root: str) -> DataFrame:
    results, variants = masterdata.variant_updates(load_tables(spark, root))
    return _persist(spark, "variant_updates", results, product_variants=variants)


def product_onboarding(spark: SparkSession, root: str) -> DataFrame:
    out = masterdata.product_onboarding(load_tables(spark, root))
    return _persist(spark, "product_onboarding", out.pop("results"), **out)


def row_deactivations(spark: SparkSession, root: str) -> DataFrame:
    results, variants = masterdata.row_deactivations(load_tables(spark, root))
    return _persist(spark, "row_deactivations", results, product_variants=variants)


def category_changes(spark: SparkSession, root: str) -> DataFrame:
    results, categories = masterdata.category_changes(load_tables(spark, root))
    return _persist(spark, "category_changes", results, categories=categories)


def category_deactivations(spark: SparkSession, root: str) -> DataFrame:
    """Deactivate categories 1 and 3 and their direct children; write the snapshot."""
    categories = masterdata.deactivate_categories(load_tables(spark, root), [1, 3])
    run = new_run_dir(spark, "category_deactivations")
    categories.write.parquet(f"{run}/categories")
    return spark.read.parquet(f"{run}/categories").select("id", "is_active")


def discount_changes(spark: SparkSession, root: str) -> DataFrame:
    results, discounts = masterdata.discount_changes(load_tables(spark, root))
    return _persist(spark, "discount_changes", results, discounts=discounts)


def branch_changes(spark: SparkSession, root: str) -> DataFrame:
    results, branches = masterdata.branch_changes(load_tables(spark, root))
    return _persist(spark, "branch_changes", results, branches=branches)


def branch_purge(spark: SparkSession, root: str) -> DataFrame:
    """Purge inactive, unreferenced branches with their stock rows and parked carts."""
    t = load_tables(spark, root)
    _, parked = held.held_cart_requests(t)
    out = masterdata.branch_purge(t, parked.drop("item_count"))
    return _persist(spark, "branch_purge", out.pop("results"), **out)


def staff_changes(spark: SparkSession, root: str) -> DataFrame:
    results, staff = masterdata.staff_changes(load_tables(spark, root))
    return _persist(spark, "staff_changes", results, staff=staff)


def dedupe_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Keep one inventory row per (variant, branch); write the repaired snapshot."""
    run = new_run_dir(spark, "dedupe_inventory")
    quality.dedupe_inventory(load_tables(spark, root)).write.parquet(f"{run}/inventory")
    return spark.read.parquet(f"{run}/inventory")


def backfill_nulls(spark: SparkSession, root: str) -> DataFrame:
    out = quality.backfill_nulls(load_tables(spark, root))
    return _persist(spark, "backfill_nulls", out.pop("changes"), **out)


def insert_missing_discounts(spark: SparkSession, root: str) -> DataFrame:
    results, discounts = quality.insert_missing_discounts(load_tables(spark, root))
    return _persist(spark, "insert_missing_discounts", results, discounts=discounts)


def merge_duplicate_categories(spark: SparkSession, root: str) -> DataFrame:
    out = quality.merge_duplicate_categories(load_tables(spark, root))
    return _persist(spark, "merge_duplicate_categories", out.pop("results"), **out)


def merge_duplicate_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Merge duplicate categories, products and variants; write the catalog and the
    referring tables; return one row per row merged away."""
    out = merging.merge_duplicate_catalog(load_tables(spark, root))
    return _persist(spark, "merge_duplicate_catalog", out.pop("results"), **out)


def access_review(spark: SparkSession, root: str) -> DataFrame:
    return access.access_review(load_tables(spark, root))


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.key_violations(load_tables(spark, root))


def reference_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.reference_violations(load_tables(spark, root))


def check_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_violations(load_tables(spark, root))


def publish_facts_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Publish receipts and lines partitioned by local sale day under the output root."""
    return quality.publish_facts_by_day(load_tables(spark, root), f"{output_root(spark)}/published_facts")


def stream_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals per branch from receipts and refunds read as streams (48 hours lateness)."""
    run = stream_dir(spark, "stream_daily_revenue")
    return daily_revenue.run_daily_revenue(spark, f"{root}/receipts.parquet*", f"{root}/refunds.parquet*",
                                           f"{run}/out", f"{run}/checkpoint")


def stream_stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Stock and average cost per (variant, branch) from the request log read as a stream."""
    run = stream_dir(spark, "stream_stock_ledger")
    t = load_tables(spark, root)
    log = (requests.request_stream(spark, f"{root}/pos_requests.parquet*", stock.STOCK_KINDS))
    events = stock.stock_events(t, log)
    opening = stock.opening_stock(t, with_threshold=True)
    return stock_ledger.run_stock_ledger(spark, events, opening, f"{run}/out", f"{run}/checkpoint")


def stream_checkout_requests(spark: SparkSession, root: str) -> DataFrame:
    """Checkout run on the request log read as a stream, batch by batch."""
    run = stream_dir(spark, "stream_checkout_requests")
    return checkout_stream.run_checkout_stream(spark, load_tables(spark, root), f"{root}/pos_requests.parquet*",
                                               f"{run}/out", f"{run}/checkpoint")


def movement_history(spark: SparkSession, root: str) -> DataFrame:
    """Each branch's 50 newest stock movements, from stock requests, sales and returns."""
    run = new_run_dir(spark, "movement_history")
    t = load_tables(spark, root)
    moves = stock.apply_stock_requests(t, f"{run}/_staged")["movements"]
    return replay.movement_history(t, moves, limit=50)


def stock_ledger_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay all stock events from the opening inventory; write the closing state;
    return quantity and average cost after each event."""
    run = new_run_dir(spark, "stock_ledger_replay")
    out = replay.replay_history(load_tables(spark, root))
    out["closing"].write.parquet(f"{run}/closing")
    out["events"].write.parquet(f"{run}/events")
    return spark.read.parquet(f"{run}/events")
