-- Every live variant at every active branch with price and the branch's active stock.
WITH s AS (
  SELECT variant_id, branch_id, arg_max(stock_qty, id) AS q FROM inventory
  WHERE is_active AND variant_id IS NOT NULL AND branch_id IS NOT NULL GROUP BY 1, 2)
SELECT b.id AS branch_id, p.id AS product_id, p.name, v.id AS variant_id, v.sku, v.size, v.color, v.barcode,
       coalesce(v.variant_price, p.base_price) AS price, CAST(coalesce(s.q, 0) AS INTEGER) AS stock_qty
FROM branches b CROSS JOIN product_variants v JOIN products p ON p.id = v.product_id
LEFT JOIN s ON s.variant_id = v.id AND s.branch_id = b.id
WHERE coalesce(b.is_active, true) AND v.is_active AND p.is_active
