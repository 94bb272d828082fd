"""Stock requests and thresholds against plain serial models on the sample."""

from __future__ import annotations

import json
import tempfile

from shoptally.plans import stock
from shoptally.sources.requests import request_stream
from shoptally.sources.tables import load_tables
from tests.builders import tables, utc
from tests.conftest import data_dir
from tests.models.serial_stock import run as serial_stock


def test_stock_requests_match_serial_replay(spark):
    root = data_dir()
    out = stock.apply_stock_requests(load_tables(spark, root), tempfile.mkdtemp(prefix="stock-"))
    got = {}
    for r in out["results"].collect():
        cost = None if r["cost_after"] is None else int(r["cost_after"] * 100)
        got[r["seq"]] = (r["status"], r["reason"], r["qty_after"], cost)
    assert got == serial_stock(root)


def test_movements_sum_to_the_stock_change(spark):
    root = data_dir()
    t = load_tables(spark, root)
    out = stock.apply_stock_requests(t, tempfile.mkdtemp(prefix="stock-"))
    moves = out["movements"].toPandas()
    signed = moves.assign(q=moves.quantity.where(moves.movement_type != "transfer_out", -moves.quantity))
    net = signed.groupby(["variant_id", "branch_id"]).q.sum()
    before = stock.opening_stock(t).toPandas().set_index(["variant_id", "branch_id"]).qty
    after = out["inventory"].toPandas().dropna(subset=["variant_id", "branch_id"])
    after = after.sort_values("id").groupby(["variant_id", "branch_id"]).stock_qty.last()
    for key, change in net.items():
        assert after.get(key, 0) - before.get(key, 0) == change


def test_thresholds(spark):
    results, inventory = stock.threshold_requests(load_tables(spark, data_dir()))
    rows = results.collect()
    assert {r["status"] for r in rows} <= {"applied", "noop", "rejected"}
    applied = [r for r in rows if r["status"] == "applied"]
    inv = {(r["variant_id"], r["branch_id"]): r["low_stock_threshold"] for r in inventory.collect()}
    for r in applied:
        assert inv[(r["variant_id"], r["branch_id"])] == r["final_threshold"]


OWNER = {"id": 1, "username": "owner", "role_id": 1, "is_active": True}


def requests(*rows):
    """Made-up requests of the owner for the test: (kind, body) in order."""
    return [{"seq": i, "ts": utc(2025, 3, 1, 10, 0, i), "user_id": 1, "kind": kind, "body": json.dumps(body)}
            for i, (kind, body) in enumerate(rows, 1)]


def test_too_large_a_receipt_is_refused_alone(spark):
    def receive(**more):
        return "receive", {"variant_id": 11, "branch_id": 1, **more}
    t = tables(spark, staff=[OWNER], pos_requests=requests(
        receive(quantity=3_000_000_000), receive(quantity=2_000_000_000), receive(quantity=2_000_000_000),
        receive(quantity=1, unit_cost=123_456_789.5), receive(quantity=5, unit_cost=10)))
    out = stock.apply_stock_requests(t, tempfile.mkdtemp(prefix="stock-"))
    got = {r["seq"]: (r["reason"], r["qty_after"]) for r in out["results"].collect()}
    assert got == {1: ("bad_quantity", None), 2: (None, 2_000_000_000), 3: ("bad_quantity", None),
                   4: ("bad_quantity", None), 5: (None, 2_000_000_005)}


def test_thresholds_that_are_no_positive_integers(spark):
    t = tables(spark, staff=[OWNER], inventory=[{"id": 1, "variant_id": 11, "branch_id": 1, "stock_qty": 2}],
               pos_requests=requests(*[("threshold", {"variant_id": 11, "branch_id": 1, "threshold": x})
                                       for x in ("5", 2.5, 0, 3_000_000_000, 7)]))
    results, _ = stock.threshold_requests(t)
    assert [r["reason"] for r in results.orderBy("seq").collect()] == ["bad_threshold"] * 4 + [None]
