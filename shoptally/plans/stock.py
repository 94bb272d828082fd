"""Stock requests: receipts of stock, stock counts, branch transfers and
low-stock thresholds, applied in arrival order.

Checks that need no stock (body, role, quantities, branches) run as column
expressions; only the stock check of a transfer needs the ordered ledger
fold, which runs per variant.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.functions.money import cents
from shoptally.operators import ledger
from shoptally.operators.dedupe import latest_per_key
from shoptally.operators.numbering import number_rows
from shoptally.plans.lookups import acting_users
from shoptally.sources.requests import request_log, typed_requests
from shoptally.sources.tables import Tables

OWNER, MANAGER = 1, 2
MAX_COST = Decimal("99999999.99")  # the highest cost that a stock row can hold
STOCK_KINDS = ["receive", "adjust", "transfer"]


def may_manage(branch: Column) -> Column:
    """Owners manage every branch; managers only their own."""
    return (F.col("user_role") == F.lit(OWNER)) | (
        (F.col("user_role") == F.lit(MANAGER)) & (F.col("user_branch") == branch))


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check; each check is (failed, reason)."""
    out = F.lit(None).cast("string")
    for failed, reason in reversed(checks):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def stock_events(t: Tables, log: DataFrame | None = None) -> DataFrame:
    """Stock requests as ledger events with their static reject reason.

    Columns: seq, ts, user_id, kind, variant_id, branch_id (the source for a
    transfer), to_branch_id, n (units received, counted or moved), cost
    (cents), note and reason.
    """
    log = log if log is not None else request_log(t, STOCK_KINDS)
    users = acting_users(t)
    parts = []
    for kind in STOCK_KINDS:
        r = typed_requests(log, kind).join(users, "user_id", "left")
        if kind == "receive":
            at, to, n = F.col("b_branch_id"), F.lit(None).cast("long"), F.col("b_quantity")
            cost = F.col("b_unit_cost")
            bad_q = n.isNull() | (n <= 0) | (F.col("has_unit_cost") & (cost.isNull() | (cost < 0) | (cost > MAX_COST)))
            same = F.lit(False)
            needed = F.col("b_variant_id").isNull() | at.isNull()
        elif kind == "adjust":
            at, to, n = F.col("b_branch_id"), F.lit(None).cast("long"), F.col("b_new_qty")
            cost = F.lit(None).cast("decimal(12,2)")
            bad_q = n.isNull() | (n < 0)
            same = F.lit(False)
            needed = F.col("b_variant_id").isNull() | at.isNull()
        else:
            at, to, n = F.col("b_from_branch_id"), F.col("b_to_branch_id"), F.col("b_quantity")
            cost = F.lit(None).cast("decimal(12,2)")
            bad_q = n.isNull() | (n <= 0)
            same = at == to
            needed = F.col("b_variant_id").isNull() | at.isNull() | to.isNull()
        reason = first_reason((~F.col("is_object") | ~F.col("types_ok") | needed, "malformed"),
                              (~may_manage(at), "forbidden"), (bad_q | (n > ledger.MAX_QTY), "bad_quantity"), (same, "same_branch"))
        parts.append(r.select("seq", "ts", "user_id", F.lit(kind).alias("kind"),
                              F.col("b_variant_id").alias("variant_id"), at.alias("branch_id"),
                              to.alias("to_branch_id"), n.alias("n"), cents(cost).cast("long").alias("cost"),
                              F.col("b_note").alias("note") if kind != "transfer" else F.lit(None).cast("string").alias("note"),
                              reason.alias("reason")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def opening_stock(t: Tables, with_threshold: bool = False) -> DataFrame:
    """Opening state per (variant, branch): the highest-id inventory row, NULL quantity as 0."""
    inv = latest_per_key(t.inventory, ["variant_id", "branch_id"], [F.col("id")], keep_null_keys=False)
    cols = [F.col("variant_id"), F.col("branch_id"), F.coalesce("stock_qty", F.lit(0)).cast("long").alias("qty"),
            cents(F.col("avg_cost")).cast("long").alias("cost")]
    if with_threshold:
        cols.append(F.col("low_stock_threshold").cast("long").alias("threshold"))
    return inv.select(*cols)


def fold_partitions(df: DataFrame) -> int:
    """Tasks for a Python fold: the session's shuffle partitions.

    The fold's input is small per row but costly per group, so the shuffle
    feeding it is given an explicit width; adaptive execution would otherwise
    coalesce it into a few tasks and run the Python fold serially.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def replay(events: DataFrame, opening: DataFrame) -> DataFrame:
    """Fold accepted events over the opening state, per variant, in seq order.

    Opening rows join the events as rows of kind 'opening' that sort first;
    rows are hash-partitioned by variant and sorted within each partition by
    (variant, seq) (an external sort that spills), then folded in one pass
    per partition, so no variant's events need to fit in memory at once.
    """
    ev = events.select(*ledger.FOLD_IN)
    op = (opening.join(ev.select("variant_id").distinct(), "variant_id", "left_semi")
          .select("variant_id", F.lit(-1).cast("long").alias("seq"), F.lit(ledger.OPENING).alias("kind"), "branch_id",
                  F.lit(None).cast("long").alias("to_branch_id"), F.col("qty").alias("n"), "cost",
                  F.lit(None).cast("string").alias("reason")))
    rows = (ev.unionByName(op).repartition(fold_partitions(events), "variant_id")
            .sortWithinPartitions("variant_id", "seq"))
    return rows.mapInPandas(ledger.fold_partition, ledger.EVENT_OUT)


def _money(col: str) -> Column:
    return (F.col(col) / 100).cast("decimal(10,2)")


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result once and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def apply_stock_requests(t: Tables, staged: str) -> dict[str, DataFrame]:
    """Apply receive, adjust and transfer requests in seq order.

    The typed events and the fold's rows are each written once under
    ``staged``; every output derives from those copies: ``results`` (one row
    per request), ``movements``, ``transfers`` and the closing ``inventory``.
    """
    events = stage(stock_events(t), f"{staged}/events")
    static = events.filter(F.col("reason").isNotNull())
    fold = stage(replay(events.filter(F.col("reason").isNull()), opening_stock(t)), f"{staged}/fold")
    ev_rows = fold.filter(F.col("row_type") == "event").drop("variant_id", "reason_", "row_type")
    meta = events.select("seq", "ts", "user_id", "kind", "variant_id", F.col("branch_id").alias("from_branch"),
                         "to_branch_id", "n", F.col("cost").alias("given_cost"), "note")
    applied = meta.join(ev_rows, "seq")
    results = applied.select(
        "seq", "kind", "status", "reason", "variant_id", "branch_id", F.col("movement").cast("int"),
        F.col("qty_after").cast("int"), _money("cost_after").alias("cost_after"))
    rejected = static.select(
        "seq", "kind", F.lit("rejected").alias("status"), "reason", "variant_id",
        F.when(F.col("kind") == "transfer", F.col("to_branch_id")).otherwise(F.col("branch_id")).alias("branch_id"),
        F.lit(None).cast("int").alias("movement"), F.lit(None).cast("int").alias("qty_after"),
        F.lit(None).cast("decimal(10,2)").alias("cost_after"))
    ok = applied.filter(F.col("status") == "ok")
    mv_type = F.when(F.col("kind") == "receive", F.lit("receive")).otherwise(F.lit("adjustment"))
    note = F.coalesce(F.col("note"), F.when(F.col("kind") == "receive", F.lit("Stock received"))
                      .otherwise(F.lit("Manual adjustment")))
    single = ok.filter(F.col("kind") != "transfer").select(
        "variant_id", "branch_id", mv_type.alias("movement_type"), F.col("movement").cast("int").alias("quantity"),
        F.when(F.col("kind") == "receive", _money("given_cost")).alias("unit_cost"), F.col("seq").alias("reference_id"),
        note.alias("note"), F.col("user_id").alias("created_by"), F.col("ts").alias("created_at"))
    moves = ok.filter(F.col("kind") == "transfer").select(
        "variant_id", "seq", "user_id", "ts", "n", "from_branch", "to_branch_id", "source_cost_after",
        F.inline(F.array(F.struct(F.lit("transfer_out").alias("movement_type"), F.col("from_branch").alias("at")),
                         F.struct(F.lit("transfer_in").alias("movement_type"), F.col("to_branch_id").alias("at")))))
    transfer_moves = moves.select(
        "variant_id", F.col("at").alias("branch_id"), "movement_type", F.col("n").cast("int").alias("quantity"),
        _money("source_cost_after").alias("unit_cost"), F.col("seq").alias("reference_id"),
        F.lit(None).cast("string").alias("note"), F.col("user_id").alias("created_by"), F.col("ts").alias("created_at"))
    transfers = ok.filter(F.col("kind") == "transfer").select(
        F.col("seq").alias("id"), F.col("from_branch").alias("from_branch_id"), "to_branch_id", "variant_id",
        F.col("n").cast("int").alias("quantity"), F.lit("completed").alias("status"),
        F.lit(None).cast("string").alias("note"), F.col("user_id").alias("created_by"),
        F.lit(None).cast("timestamp").alias("completed_at"), F.col("ts").alias("created_at"))
    closes = fold.filter(F.col("row_type") == "close").select(
        "variant_id", "branch_id", F.col("qty_after").cast("int").alias("new_qty"),
        _money("cost_after").alias("new_cost"), "last_seq")
    return {"results": results.unionByName(rejected), "movements": single.unionByName(transfer_moves),
            "transfers": transfers,
            "inventory": merge_inventory(t.inventory, closes)}


def merge_inventory(inventory: DataFrame, closes: DataFrame) -> DataFrame:
    """Write closing (variant, branch) states onto the inventory snapshot.

    The highest-id row of a pair takes the new quantity and cost and becomes
    active, unless ``closes`` has a column ``wakes`` that is false; other rows are
    unchanged. Pairs with no row get a new row, with ids after the current maximum
    in order of ``last_seq``.
    """
    if "wakes" not in closes.columns:
        closes = closes.withColumn("wakes", F.lit(True))
    keyed = inventory.filter(F.col("variant_id").isNotNull() & F.col("branch_id").isNotNull())
    top = keyed.groupBy("variant_id", "branch_id").agg(F.max("id").alias("_top"))
    c = closes.join(top, ["variant_id", "branch_id"], "left")
    upd = c.filter(F.col("_top").isNotNull()).select(F.col("_top").alias("id"), "new_qty", "new_cost", "wakes")
    merged = (inventory.join(upd, "id", "left")
              .select("id", "variant_id", "branch_id",
                      F.when(F.col("new_qty").isNotNull(), F.col("new_qty")).otherwise(F.col("stock_qty")).alias("stock_qty"),
                      "low_stock_threshold",
                      F.when(F.col("new_qty").isNotNull(), F.col("new_cost")).otherwise(F.col("avg_cost")).alias("avg_cost"),
                      F.when(F.col("wakes"), F.lit(True)).otherwise(F.col("is_active")).alias("is_active")))
    start = inventory.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_m"))
    fresh = number_rows(c.filter(F.col("_top").isNull()), ["last_seq", "variant_id", "branch_id"], 0, "new_index")
    new_rows = (fresh.crossJoin(F.broadcast(start))
                .select((F.col("_m") + F.col("new_index")).alias("id"), "variant_id", "branch_id",
                        F.col("new_qty").alias("stock_qty"), F.lit(5).alias("low_stock_threshold"),
                        F.col("new_cost").alias("avg_cost"), F.lit(True).alias("is_active")))
    return merged.unionByName(new_rows)


def threshold_requests(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Apply low-stock threshold changes; returns (results, new inventory).

    Rejected: malformed, forbidden, bad_threshold (not an integer >= 1).
    Otherwise 'noop' when no inventory row has the pair, else 'applied'; the
    applied request with the highest seq per pair sets every row of that pair.
    """
    # A mistyped id reads as NULL, and so does a mistyped threshold, which has a reason of its own.
    r = typed_requests(request_log(t, ["threshold"]), "threshold").join(acting_users(t), "user_id", "left")
    needed = F.col("b_variant_id").isNull() | F.col("b_branch_id").isNull()
    reason = first_reason((~F.col("is_object") | needed, "malformed"),
                          (~may_manage(F.col("b_branch_id")), "forbidden"),
                          (F.col("b_threshold").isNull() | ~F.col("b_threshold").between(1, ledger.MAX_QTY), "bad_threshold"))
    reqs = r.select("seq", F.col("b_variant_id").alias("variant_id"), F.col("b_branch_id").alias("branch_id"),
                    F.col("b_threshold").alias("threshold"), reason.alias("reason"))
    pairs = t.inventory.select("variant_id", "branch_id").distinct()
    ok = reqs.filter(F.col("reason").isNull()).join(pairs.withColumn("_exists", F.lit(True)),
                                                    ["variant_id", "branch_id"], "left")
    final = (ok.filter(F.col("_exists")).groupBy("variant_id", "branch_id")
             .agg(F.max_by("threshold", F.col("seq")).alias("final_threshold")))
    status = (F.when(F.col("reason").isNotNull(), F.lit("rejected"))
              .when(F.col("_exists").isNull(), F.lit("noop")).otherwise(F.lit("applied")))
    results = (reqs.join(ok.select("seq", "_exists"), "seq", "left")
               .join(final, ["variant_id", "branch_id"], "left")
               .select("seq", status.alias("status"), "reason", "variant_id", "branch_id",
                       F.when(status == "applied", F.col("final_threshold")).cast("int").alias("final_threshold")))
    inv = (t.inventory.join(final, ["variant_id", "branch_id"], "left")
           .select("id", "variant_id", "branch_id", "stock_qty",
                   F.coalesce(F.col("final_threshold").cast("int"), F.col("low_stock_threshold")).alias("low_stock_threshold"),
                   "avg_cost", "is_active"))
    return results, inv
