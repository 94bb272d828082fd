"""Typing the request log: JSON types per kind, rejects, and the typed outputs per kind."""

from __future__ import annotations

import json
import tempfile

from shoptally.sources import requests
from shoptally.sources.tables import load_tables
from tests.builders import tables, utc
from tests.conftest import data_dir


def test_json_types_decide_the_reason(spark):
    # Made-up request bodies for the test.
    bodies = [("receive", {"variant_id": 1, "branch_id": 2, "quantity": 3, "unit_cost": 10.5}),
              ("receive", {"variant_id": 1, "branch_id": 2, "quantity": "3"}),
              ("receive", {"variant_id": 1, "branch_id": 2, "quantity": 3.0}),
              ("checkout", {"branch_id": 1, "cart": [{"sku": "A", "quantity": 1}, {"sku": 5, "quantity": 1}]}),
              ("checkout", {"branch_id": 1, "cart": [{"sku": "A", "quantity": 1}], "extra": [1, 2]}),
              ("scan", {"barcode": None, "branch_id": 3}),
              ("teleport", {"x": 1})]
    rows = [{"seq": i, "ts": utc(2025, 1, 1, 0, 0, i), "user_id": 1, "kind": k, "body": json.dumps(b)}
            for i, (k, b) in enumerate(bodies)]
    rows.append({"seq": 99, "ts": utc(2025, 1, 1), "user_id": 1, "kind": "scan", "body": '{"barcode": "47'})
    rows.append({"seq": 98, "ts": utc(2025, 1, 1), "user_id": 1, "kind": "scan", "body": '[1, 2]'})
    got = {r["seq"]: r["reason"] for r in requests.ingest_requests(tables(spark, pos_requests=rows)).collect()}
    assert got == {0: None, 1: "bad_type", 2: "bad_type", 3: "bad_type", 4: None, 5: None, 6: "unknown_kind",
                   99: "malformed", 98: "malformed"}


def test_typed_outputs_hold_every_ok_request(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    out = tempfile.mkdtemp(prefix="ingest-")
    paths = requests.write_ingested(t, out)
    status = requests.ingest_requests(t).groupBy("kind", "status").count().collect()
    ok = {r["kind"]: r["count"] for r in status if r["status"] == "ok"}
    rejected = sum(r["count"] for r in status if r["status"] == "reject")
    for kind, n in ok.items():
        assert spark.read.parquet(paths[kind]).count() == n
    assert spark.read.parquet(paths["rejects"]).count() == rejected
