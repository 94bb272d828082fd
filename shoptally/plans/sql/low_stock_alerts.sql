-- Active stock rows of live variants at or below their threshold.
SELECT i.id AS inventory_id, i.variant_id, i.branch_id, b.branch_name, p.name AS product_name, v.sku, v.size, v.color,
       i.stock_qty, CAST(coalesce(i.low_stock_threshold, 5) AS INTEGER) AS threshold
FROM inventory i JOIN product_variants v ON v.id = i.variant_id JOIN products p ON p.id = v.product_id
JOIN branches b ON b.id = i.branch_id
WHERE i.is_active AND v.is_active AND p.is_active AND i.stock_qty <= coalesce(i.low_stock_threshold, 5)
