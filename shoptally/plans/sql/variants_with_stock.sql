-- Active variants with their active stock rows as an ordered nested list.
WITH s AS (
  SELECT i.variant_id, list({'branch_id': i.branch_id, 'branch_name': b.branch_name, 'stock_qty': i.stock_qty, 'avg_cost': i.avg_cost}
              ORDER BY i.branch_id NULLS FIRST, i.stock_qty NULLS FIRST, i.avg_cost NULLS FIRST) AS stock
  FROM inventory i LEFT JOIN branches b ON b.id = i.branch_id
  WHERE i.is_active AND i.branch_id IS NOT NULL GROUP BY i.variant_id)
SELECT v.id, v.product_id, v.sku, v.size, v.color, v.barcode, v.variant_price, coalesce(s.stock, []) AS stock
FROM product_variants v LEFT JOIN s ON s.variant_id = v.id WHERE v.is_active
