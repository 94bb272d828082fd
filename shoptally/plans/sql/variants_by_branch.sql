-- Active stock rows of active variants at existing branches, each with a one-element stock list.
SELECT i.id AS inventory_id, i.branch_id, v.id, v.product_id, v.sku, v.size, v.color, v.barcode, v.variant_price,
       [{'branch_id': i.branch_id, 'branch_name': b.branch_name, 'stock_qty': i.stock_qty, 'avg_cost': i.avg_cost}] AS stock
FROM inventory i JOIN branches b ON b.id = i.branch_id JOIN product_variants v ON v.id = i.variant_id
WHERE i.is_active AND v.is_active
