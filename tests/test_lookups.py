"""Product search through the n-gram index equals a brute-force LIKE over every pair."""

from __future__ import annotations

import re

from shoptally.plans.lookups import matching_variants, search_products
from shoptally.sources.tables import load_tables
from tests.conftest import data_dir


def like_contains(text: str | None, q: str) -> bool:
    if text is None:
        return False
    pattern = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in q.lower())
    return re.search(pattern, text.lower(), re.S) is not None


VARIANTS = [(1, "Linen Kurta", "SK-1-M-1", "4790001"), (2, "linen kurta", "SK-2-L-2", None),
            (3, "Denim Jacket", "SK-3-S-3", "4790003"), (4, "Ombré Hoodie", "SK-4-XL-4", "4790004"),
            (5, None, "AB%_CD", "47_90"), (6, "Back\\slash Tee", "SK-6", "4790006")]
# Made-up search texts for the test, with wildcards, a backslash and odd characters.
SEARCHES = [(1, "kurta"), (2, "KURTA"), (3, "sk-"), (4, "%ket"), (5, "l_nen"), (6, "%%"), (7, "a"),
            (8, "ré"), (9, "47_9"), (10, "\\s"), (11, "zz"), (12, "en k"), (13, "_"), (14, "ck\\sl")]


def test_index_join_equals_brute_force(spark):
    v = spark.createDataFrame(VARIANTS, "variant_id long, product_name string, sku string, barcode string")
    s = spark.createDataFrame(SEARCHES, "seq long, q string")
    got = {(r["seq"], r["variant_id"]) for r in matching_variants(s, v).join(s, "q").collect()}
    want = {(seq, vid) for seq, q in SEARCHES for vid, name, sku, bc in VARIANTS
            if like_contains(name, q) or like_contains(sku, q) or like_contains(bc, q)}
    assert got == want


def test_common_texts_are_answered_from_the_first_names(spark):
    """With a small head of the catalog, some texts find 50 rows there and others need all of it."""
    t = load_tables(spark, data_dir())
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(search_products(t, head=150)) == rows(search_products(t))
