"""Analyses of sales and refunds, worked by hand."""

from __future__ import annotations

from datetime import date

from shoptally.plans import history
from tests.builders import money, tables, utc

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)


def sale(i, branch=1, total=10, at=utc(2025, 3, 5, 8), **more):
    return {"id": i, "branch_id": branch, "total_amount": money(total), "sale_date": at} | more


def line(i, sale_id, variant, quantity=1, price=10):
    return {"id": i, "sale_id": sale_id, "variant_id": variant, "quantity": quantity, "unit_price": money(price),
            "total_price": money(price * quantity)}


def rows(df, *columns):
    return {tuple(r[c] for c in columns) for r in df.collect()}


def test_receipt_documents_nest_each_line_once(spark):
    t = tables(spark, receipts=[sale(1, cashier_id=7, discount_id=3), sale(2, branch=None)],
               receipt_lines=[line(2, 1, 6, 2), line(1, 1, 5), line(1, 1, 5)],
               branches=[{"id": 1, "branch_name": "Main", "phone": "1"}], discounts=[{"id": 3, "name": "Ten"}],
               staff=[{"id": 7, "full_name": "Till"}], products=[{"id": 10, "name": "Shirt"}],
               product_variants=[{"id": 5, "product_id": 10, "sku": "S"}])
    found = {r["id"]: r for r in history.receipt_documents(t).collect()}
    assert (found[1]["branch_name"], found[1]["cashier_name"], found[1]["discount_name"]) == ("Main", "Till", "Ten")
    assert [(i["id"], i["sku"], i["product_name"], i["quantity"]) for i in found[1]["items"]] == [
        (1, "S", "Shirt", 1), (2, None, None, 2)]
    assert found[2]["items"] == [] and found[2]["branch_name"] is None
