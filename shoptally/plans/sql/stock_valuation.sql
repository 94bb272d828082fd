-- Stock value per branch after keeping the highest-id row per (variant, branch).
WITH d AS (
  SELECT * FROM inventory i WHERE variant_id IS NOT NULL AND branch_id IS NOT NULL
  AND id = (SELECT max(id) FROM inventory j WHERE j.variant_id = i.variant_id AND j.branch_id = i.branch_id)),
r AS (SELECT d.* FROM d JOIN product_variants v ON v.id = d.variant_id JOIN products p ON p.id = v.product_id
      WHERE d.is_active AND v.is_active AND p.is_active)
SELECT branch_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(coalesce(sum(CASE WHEN stock_qty > 0 THEN stock_qty END), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(CASE WHEN stock_qty > 0 AND avg_cost IS NOT NULL THEN stock_qty * avg_cost END), 0) AS DECIMAL(20,2)) AS value,
       CAST(count(*) FILTER (WHERE stock_qty > 0 AND avg_cost IS NULL) AS BIGINT) AS rows_missing_cost,
       CAST(count(*) FILTER (WHERE stock_qty < 0) AS BIGINT) AS negative_rows
FROM r GROUP BY branch_id
