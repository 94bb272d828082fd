-- Active stock rows of live variants at existing branches with product, category and branch fields.
SELECT i.id AS inventory_id, i.variant_id, i.branch_id, b.branch_name, i.stock_qty,
       CAST(coalesce(i.low_stock_threshold, 5) AS INTEGER) AS threshold, i.avg_cost, v.sku, v.size, v.color, v.barcode,
       p.id AS product_id, p.name AS product_name, c.name AS category_name
FROM inventory i JOIN product_variants v ON v.id = i.variant_id JOIN products p ON p.id = v.product_id
JOIN branches b ON b.id = i.branch_id LEFT JOIN categories c ON c.id = p.category_id
WHERE i.is_active AND v.is_active AND p.is_active
