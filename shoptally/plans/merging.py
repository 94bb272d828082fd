"""Merging duplicate catalog entries through all levels, from categories down to variants.

A reference counts as the row that survives, so a merge can make further rows equal:
two categories become one, then their children of the same name, then the products in
those. Categories are regrouped until nothing changes, once per level of the tree;
products and variants then need one pass each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.functions.text import trim_space
from shoptally.session import staged
from shoptally.sources.tables import Tables

REFERRING = ("receipt_lines", "inventory", "opening_stock", "stock_movements", "stock_transfers")  # to variants


def same_text(column: str) -> Column:
    """Texts that differ only in case and outer white space are equal."""
    return F.lower(trim_space(F.col(column)))


def survivors(rows: DataFrame, keys: list[Column]) -> DataFrame:
    """id and original_id, the lowest id with equal keys, of the rows that are merged away."""
    names = [f"_k{i}" for i in range(len(keys))]
    keyed = rows.select("id", *[k.alias(n) for k, n in zip(keys, names)]).dropna(subset=names)
    first = keyed.groupBy(*names).agg(F.min("id").alias("original_id"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return keyed.join(first, names).filter("id <> original_id").select("id", "original_id")


def repointed(rows: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """``rows`` with merged ids in ``column`` replaced by their survivors."""
    to = merged.select(F.col("id").alias("_merged"), "original_id")
    return (rows.join(to, F.col(column) == F.col("_merged"), "left")
            .select(*[F.coalesce("original_id", column).alias(column) if c == column else F.col(c) for c in rows.columns]))


def merged_categories(categories: DataFrame) -> DataFrame:
    """id and original_id of duplicate categories, by name and surviving parent; no parent equals no parent."""
    merged = categories.select("id", F.col("id").alias("original_id")).limit(0)
    count = 0
    while True:
        rows = repointed(categories, "parent_id", merged)
        parent = F.struct(F.col("parent_id").isNull(), F.coalesce("parent_id", F.lit(0)))
        merged = staged(survivors(rows, [same_text("name"), parent]), "merged")
        now = merged.count()
        if now == count:
            return merged
        count = now


def merge_duplicate_catalog(t: Tables) -> dict[str, DataFrame]:
    """Merge duplicate categories, products and variants and repoint what refers to them.

    Categories are equal in name and parent, products in name, base price and
    category, variants in size, colour and product; but for the parent, a null makes
    no duplicate. The lowest id survives. Outputs: ``results``, one row per row merged
    away with its final survivor and how many rows named it, the three catalog tables
    without merged rows, and the referring tables, row by row, with the surviving
    variants, so no sold or stocked unit is lost.
    """
    categories = merged_categories(t.categories)
    products_in = repointed(t.products, "category_id", categories)
    products = staged(survivors(products_in, [same_text("name"), F.col("base_price"), F.col("category_id")]), "merged")
    variants_in = repointed(t.product_variants, "product_id", products)
    variants = staged(survivors(variants_in, [same_text("size"), same_text("color"), F.col("product_id")]), "merged")

    def named(merged: DataFrame, *references: tuple[DataFrame, str]) -> DataFrame:
        counts = None
        for rows, column in references:
            n = rows.groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("n"))
            counts = n if counts is None else counts.unionByName(n)
        return merged.join(counts.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")

    lines = t.receipt_lines.join(variants.select(F.col("id").alias("variant_id")), "variant_id", "left_semi").dropDuplicates(["id"])
    parts = {"categories": named(categories, (t.categories, "parent_id"), (t.products, "category_id")),
             "products": named(products, (t.product_variants, "product_id")),
             "product_variants": named(variants, (lines, "variant_id"), *((t.table(n), "variant_id") for n in REFERRING[1:]))}
    results = None
    for table, rows in parts.items():
        part = rows.select(F.lit(table).alias("table_name"), F.col("id").alias("duplicate_id"), "original_id",
                           F.coalesce("n", F.lit(0)).cast("long").alias("references_repointed"))
        results = part if results is None else results.unionByName(part)
    return {"results": results,
            "categories": repointed(t.categories.join(categories, "id", "left_anti"), "parent_id", categories),
            "products": products_in.join(products, "id", "left_anti"),
            "product_variants": variants_in.join(variants, "id", "left_anti"),
            **{name: repointed(t.table(name), "variant_id", variants) for name in REFERRING}}
