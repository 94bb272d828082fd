"""Newest movements, receipt search within a branch, and stock lists for managers."""

from __future__ import annotations

from datetime import timedelta

from shoptally.plans import history
from tests.builders import money, tables, utc

START = utc(2025, 3, 1)


def sale(i, branch, lines, minutes):
    at = START + timedelta(minutes=minutes)
    return ({"id": i, "branch_id": branch, "cashier_id": 1, "total_amount": money(1), "sale_date": at, "receipt_number": f"AB-{i:06}"},
            [{"id": 10 * i + k, "sale_id": i, "variant_id": k, "quantity": 1 + k, "unit_price": money(1)} for k in range(lines)])


def test_receipts_of_one_branch(spark):
    t = tables(spark, receipts=[sale(i, 1 + i % 2, 0, i)[0] for i in range(1, 7)], branches=[{"id": 1, "branch_name": "One"}])
    found = lambda **more: [r["id"] for r in history.search_receipts(t, " ab-0 ", **more).collect()]
    assert sorted(found()) == [1, 2, 3, 4, 5, 6] and sorted(found(branch_id=1)) == [2, 4, 6] and found(branch_id=9) == []


def test_exported_documents_are_compressed_and_read_back_whole(spark, tmp_path):
    t = tables(spark, receipts=[{"id": 1, "total_amount": money("3.50"), "note": "a\nb"}, {"id": 2}],
               receipt_lines=[{"id": 5, "sale_id": 1, "quantity": 2}])
    docs = history.receipt_documents(t)
    path = history.export_json(docs, str(tmp_path / "documents"))
    assert list((tmp_path / "documents").glob("*.json.gz")) and not list((tmp_path / "documents").glob("*.json"))
    assert sorted(spark.read.schema(docs.schema).json(path).collect()) == sorted(docs.collect())
