-- Per active categorised product: stock per branch by branch name, and the total.
WITH pb AS (
  SELECT v.product_id, i.branch_id, CAST(sum(coalesce(i.stock_qty, 0)) AS BIGINT) AS q
  FROM inventory i JOIN product_variants v ON v.id = i.variant_id
  WHERE i.is_active AND v.is_active AND i.branch_id IS NOT NULL GROUP BY 1, 2),
agg AS (
  SELECT pb.product_id, list({'branch_id': pb.branch_id, 'branch_name': b.branch_name, 'stock_qty': pb.q}
                            ORDER BY b.branch_name NULLS FIRST, pb.branch_id) AS stock, sum(pb.q) AS total
  FROM pb LEFT JOIN branches b ON b.id = pb.branch_id GROUP BY 1)
SELECT p.id AS product_id, p.name, p.base_price, p.description, coalesce(agg.stock, []) AS stock,
       CAST(coalesce(agg.total, 0) AS BIGINT) AS total_stock
FROM products p LEFT JOIN agg ON agg.product_id = p.id WHERE p.is_active AND p.category_id IS NOT NULL
