-- Active stock rows of live variants with product name and base price.
SELECT i.id AS inventory_id, p.name, v.sku, v.size, v.color, p.base_price, i.stock_qty
FROM inventory i JOIN product_variants v ON v.id = i.variant_id JOIN products p ON p.id = v.product_id
WHERE i.is_active AND v.is_active AND p.is_active
