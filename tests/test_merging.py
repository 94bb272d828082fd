"""Merging duplicates through all levels of a made-up catalog."""

from __future__ import annotations

from shoptally.plans.merging import REFERRING, merge_duplicate_catalog
from tests.builders import money, tables
from tests.conftest import data_dir
from shoptally.sources.tables import load_tables


def catalog(spark):
    categories = [(1, "Men", None), (2, " men", None), (10, "Shirts", 1), (11, "SHIRTS ", 2), (20, "Linen", 10), (21, "linen", 11),
                  (30, "Long", 20), (31, "long\t", 21), (40, "Shirts", None)]
    products = [(1, "Oxford", 20, 15), (2, "oxford ", 20, 15), (3, "Oxford", 21, 15), (4, "Oxford", 21, 16), (5, "Oxford", None, 15),
                (6, "Oxford", None, 15)]
    variants = [(1, 1, "M", "Blue"), (2, 2, "m", "blue"), (3, 3, "M ", "BLUE"), (4, 3, None, "Blue"), (5, 3, None, "Blue"), (6, 4, "M", "Blue")]
    lines = [{"id": i, "sale_id": 1, "variant_id": v, "quantity": 2, "unit_price": money(15)} for i, v in enumerate((1, 2, 2, 3, 6, None))]
    return tables(spark, categories=[{"id": i, "name": n, "parent_id": p} for i, n, p in categories],
                  products=[{"id": i, "name": n, "category_id": c, "base_price": money(b)} for i, n, c, b in products],
                  product_variants=[{"id": i, "product_id": p, "sku": f"S{i}", "size": s, "color": c} for i, p, s, c in variants],
                  receipt_lines=lines + lines[:4], inventory=[{"id": v, "variant_id": v, "branch_id": 1, "stock_qty": v} for v in range(1, 7)])


def test_merges_follow_through_every_level(spark):
    t = catalog(spark)
    out = merge_duplicate_catalog(t)
    got = {(r["table_name"], r["duplicate_id"]): (r["original_id"], r["references_repointed"]) for r in out["results"].collect()}
    assert got == {("categories", 2): (1, 1), ("categories", 11): (10, 1), ("categories", 21): (20, 3), ("categories", 31): (30, 0),
                   ("products", 2): (1, 1), ("products", 3): (1, 3),
                   ("product_variants", 2): (1, 3), ("product_variants", 3): (1, 2)}
    assert {(r["id"], r["product_id"]) for r in out["product_variants"].collect()} == {(1, 1), (4, 1), (5, 1), (6, 4)}
    assert {(r["id"], r["parent_id"]) for r in out["categories"].collect()} == {(1, None), (10, 1), (20, 10), (30, 20), (40, None)}
    sold = {}
    for r in out["receipt_lines"].dropDuplicates(["id"]).collect():
        sold[r["variant_id"]] = sold.get(r["variant_id"], 0) + r["quantity"]
    assert sold == {1: 8, 6: 2, None: 2}
    assert merge_duplicate_catalog(t.with_tables(**{k: v for k, v in out.items() if k != "results"}))["results"].isEmpty()


def test_units_are_kept_on_the_sample(spark):
    t = load_tables(spark, data_dir())
    out = merge_duplicate_catalog(t)
    for name in REFERRING:
        units = "stock_qty" if name in ("inventory", "opening_stock") else "quantity"
        total = lambda df: df.selectExpr("count(*)", f"sum({units})").first()
        assert total(out[name]) == total(t.table(name))
        assert out[name].join(out["results"].filter("table_name = 'product_variants'").selectExpr("duplicate_id AS variant_id"),
                              "variant_id", "left_semi").isEmpty()
