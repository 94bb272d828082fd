-- Rows breaking a primary-key or unique rule, with the number of rows sharing the value.
WITH pk AS (
  SELECT 'branches' AS t, id FROM branches UNION ALL SELECT 'staff', id FROM staff UNION ALL SELECT 'categories', id FROM categories
  UNION ALL SELECT 'discounts', id FROM discounts UNION ALL SELECT 'products', id FROM products
  UNION ALL SELECT 'product_variants', id FROM product_variants UNION ALL SELECT 'inventory', id FROM inventory
  UNION ALL SELECT 'receipts', id FROM receipts UNION ALL SELECT 'receipt_lines', id FROM receipt_lines
  UNION ALL SELECT 'refunds', id FROM refunds UNION ALL SELECT 'refund_lines', id FROM refund_lines),
pkv AS (SELECT t AS table_name, 'pk' AS rule, id, count(*) AS n FROM pk GROUP BY t, id HAVING count(*) > 1 OR id IS NULL),
u AS (
  SELECT 'staff' AS table_name, 'unique_username' AS rule, s.id, c.n FROM staff s
    JOIN (SELECT username, count(*) AS n FROM staff WHERE username IS NOT NULL GROUP BY 1 HAVING count(*) > 1) c USING (username)
  UNION ALL
  SELECT 'product_variants', 'unique_sku', v.id, c.n FROM product_variants v
    JOIN (SELECT sku, count(*) AS n FROM product_variants WHERE sku IS NOT NULL GROUP BY 1 HAVING count(*) > 1) c USING (sku)
  UNION ALL
  SELECT 'product_variants', 'unique_barcode', v.id, c.n FROM product_variants v
    JOIN (SELECT barcode, count(*) AS n FROM product_variants WHERE barcode IS NOT NULL GROUP BY 1 HAVING count(*) > 1) c USING (barcode)
  UNION ALL
  SELECT 'inventory', 'unique_pair', i.id, c.n FROM inventory i
    JOIN (SELECT variant_id, branch_id, count(*) AS n FROM inventory WHERE variant_id IS NOT NULL AND branch_id IS NOT NULL
          GROUP BY 1, 2 HAVING count(*) > 1) c USING (variant_id, branch_id))
SELECT DISTINCT table_name, rule, id, CAST(n AS BIGINT) AS n_rows FROM pkv
UNION
SELECT DISTINCT table_name, rule, id, CAST(n AS BIGINT) FROM u
