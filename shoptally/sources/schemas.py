"""Declared schemas of the retail tables.

Tables are always read with these schemas, never inferred. Money is
decimal(10,2); ids are bigint; instants are timestamps stored in UTC.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
SUM_MONEY = DecimalType(20, 2)
MEAN_MONEY = DecimalType(14, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, S, I, B, T = LongType(), StringType(), IntegerType(), BooleanType(), TimestampType()

SCHEMAS: dict[str, StructType] = {
    "branches": _schema(("id", L), ("branch_name", S), ("address", S), ("phone", S),
                        ("receipt_prefix", S), ("is_active", B), ("created_at", T)),
    "staff": _schema(("id", L), ("username", S), ("full_name", S), ("role_id", L),
                     ("branch_id", L), ("is_active", B), ("created_at", T)),
    "categories": _schema(("id", L), ("name", S), ("parent_id", L), ("size_chart_json", S),
                          ("size_chart_image", S), ("created_at", T), ("is_active", B)),
    "discounts": _schema(("id", L), ("name", S), ("type", S), ("value", MONEY),
                         ("min_amount", MONEY), ("is_active", B), ("created_at", T)),
    "products": _schema(("id", L), ("name", S), ("description", S), ("base_price", MONEY),
                        ("category_id", L), ("main_image", S), ("is_active", B), ("created_at", T)),
    "product_variants": _schema(("id", L), ("product_id", L), ("sku", S), ("size", S),
                                ("color", S), ("barcode", S), ("variant_price", MONEY),
                                ("is_active", B), ("created_at", T)),
    "inventory": _schema(("id", L), ("variant_id", L), ("branch_id", L), ("stock_qty", I),
                         ("low_stock_threshold", I), ("avg_cost", MONEY), ("is_active", B)),
    "receipts": _schema(("id", L), ("branch_id", L), ("cashier_id", L), ("subtotal", MONEY),
                        ("discount_id", L), ("discount_amount", MONEY), ("total_amount", MONEY),
                        ("payment_method", S), ("amount_tendered", MONEY), ("change_amount", MONEY),
                        ("note", S), ("sale_date", T), ("receipt_number", S)),
    "receipt_lines": _schema(("id", L), ("sale_id", L), ("variant_id", L), ("quantity", I),
                             ("unit_price", MONEY), ("unit_cost", MONEY), ("total_price", MONEY)),
    "refunds": _schema(("id", L), ("original_sale_id", L), ("branch_id", L), ("processed_by", L),
                       ("reason", S), ("refund_amount", MONEY), ("refund_method", S),
                       ("return_number", S), ("created_at", T)),
    "refund_lines": _schema(("id", L), ("return_id", L), ("sale_item_id", L), ("quantity", I),
                            ("unit_price", MONEY), ("unit_cost", MONEY)),
    "pos_requests": _schema(("seq", L), ("ts", T), ("user_id", L), ("kind", S), ("body", S)),
    "opening_stock": _schema(("id", L), ("variant_id", L), ("branch_id", L), ("stock_qty", I), ("avg_cost", MONEY)),
    # Tables the jobs also write.
    "stock_movements": _schema(("id", L), ("variant_id", L), ("branch_id", L), ("movement_type", S),
                               ("quantity", I), ("unit_cost", MONEY), ("reference_id", L),
                               ("note", S), ("created_by", L), ("created_at", T)),
    "stock_transfers": _schema(("id", L), ("from_branch_id", L), ("to_branch_id", L),
                               ("variant_id", L), ("quantity", I), ("status", S), ("note", S),
                               ("created_by", L), ("completed_at", T), ("created_at", T)),
    "held_sales": _schema(("id", L), ("branch_id", L), ("cashier_id", L), ("customer_note", S),
                          ("cart_json", S), ("discount_id", L), ("created_at", T)),
}

# Declared column defaults, used when older extracts lack a column.
DEFAULTS: dict[str, dict[str, object]] = {
    "branches": {"is_active": True},
    "staff": {"is_active": True},
    "categories": {"is_active": True},
    "discounts": {"min_amount": "0.00", "is_active": True},
    "products": {"base_price": "0.00", "is_active": True},
    "product_variants": {"is_active": True},
    "inventory": {"stock_qty": 0, "low_stock_threshold": 5, "is_active": True},
    "receipts": {"subtotal": "0.00", "discount_amount": "0.00", "payment_method": "cash",
                 "change_amount": "0.00"},
    "receipt_lines": {"quantity": 1},
    "refunds": {"refund_method": "cash"},
    "stock_transfers": {"status": "pending"},
}

RETAIL_TABLES = ("branches", "staff", "categories", "discounts", "products", "product_variants",
                 "inventory", "receipts", "receipt_lines", "refunds", "refund_lines", "pos_requests",
                 "opening_stock", "stock_movements", "stock_transfers")
