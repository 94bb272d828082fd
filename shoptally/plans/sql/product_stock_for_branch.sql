-- Every (branch, active categorised product) with that branch's stock and the all-branch total.
WITH pb AS (
  SELECT v.product_id, i.branch_id, sum(coalesce(i.stock_qty, 0)) AS q
  FROM inventory i JOIN product_variants v ON v.id = i.variant_id
  WHERE i.is_active AND v.is_active AND i.branch_id IS NOT NULL GROUP BY 1, 2),
tot AS (SELECT product_id, sum(q) AS q FROM pb GROUP BY 1)
SELECT b.id AS branch_id, p.id AS product_id, p.name, p.base_price, CAST(coalesce(pb.q, 0) AS BIGINT) AS branch_stock,
       CAST(coalesce(tot.q, 0) AS BIGINT) AS total_stock
FROM branches b CROSS JOIN products p LEFT JOIN pb ON pb.product_id = p.id AND pb.branch_id = b.id
LEFT JOIN tot ON tot.product_id = p.id
WHERE p.is_active AND p.category_id IS NOT NULL
