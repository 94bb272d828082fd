-- Per staff member, the figures of the year-end close that role and branch let them see.
WITH bounds AS (SELECT TIMESTAMPTZ '2025-12-01 18:29:59+00' AS lo, TIMESTAMPTZ '2025-12-31 18:29:59+00' AS hi),
stock AS (SELECT i.* FROM inventory i JOIN product_variants v ON v.id = i.variant_id JOIN products p ON p.id = v.product_id
          WHERE i.is_active AND v.is_active AND p.is_active),
f AS (
  SELECT branch_id, CASE WHEN sale_date BETWEEN lo AND hi THEN total_amount END AS revenue, 0 AS units, 0 AS low, 1 AS receipts FROM receipts, bounds
  UNION ALL SELECT branch_id, -refund_amount, 0, 0, 0 FROM refunds, bounds WHERE created_at BETWEEN lo AND hi
  UNION ALL SELECT branch_id, 0, stock_qty, CASE WHEN stock_qty <= coalesce(low_stock_threshold, 5) THEN 1 ELSE 0 END, 0 FROM stock),
r AS (SELECT s.id, coalesce(sum(f.revenue), 0) AS revenue, coalesce(sum(f.units), 0) AS units, coalesce(sum(f.low), 0) AS low
      FROM staff s LEFT JOIN f ON s.role_id = 1 OR s.branch_id = f.branch_id WHERE s.role_id IN (1, 2) GROUP BY 1),
l AS (SELECT s.id, coalesce(sum(f.receipts), 0) AS receipts, coalesce(sum(f.units), 0) AS units
      FROM staff s LEFT JOIN f ON s.role_id IN (1, 2) OR s.branch_id = f.branch_id WHERE s.role_id IN (1, 2, 3) GROUP BY 1)
SELECT s.id AS staff_id, s.role_id, s.branch_id, CAST(r.revenue AS DECIMAL(20,2)) AS revenue_30d, CAST(r.units AS BIGINT) AS stock_units,
       CAST(r.low AS BIGINT) AS low_stock, CAST(l.receipts AS BIGINT) AS receipts_found, CAST(l.units AS BIGINT) AS lookup_units
FROM staff s LEFT JOIN r ON r.id = s.id LEFT JOIN l ON l.id = s.id
