-- Top 200 variants by gross profit over 365 days; units gross, money net of returns.
WITH lines AS (SELECT DISTINCT * FROM receipt_lines),
sold AS (
  SELECT l.variant_id, sum(l.quantity) AS q, sum(coalesce(l.quantity * l.unit_price, 0)) AS v, sum(coalesce(l.unit_cost * l.quantity, 0)) AS c
  FROM lines l JOIN receipts r ON r.id = l.sale_id
  WHERE r.sale_date BETWEEN TIMESTAMPTZ '2024-12-31 18:29:59+00' AND TIMESTAMPTZ '2025-12-31 18:29:59+00' GROUP BY 1),
ret AS (
  SELECT l.variant_id, sum(coalesce(rl.quantity * rl.unit_price, 0)) AS v, sum(coalesce(rl.unit_cost * rl.quantity, 0)) AS c
  FROM refund_lines rl JOIN refunds f ON f.id = rl.return_id JOIN lines l ON l.id = rl.sale_item_id
  WHERE f.created_at BETWEEN TIMESTAMPTZ '2024-12-31 18:29:59+00' AND TIMESTAMPTZ '2025-12-31 18:29:59+00' GROUP BY 1),
x AS (
  SELECT s.variant_id, p.name AS product_name, pv.sku, pv.size, pv.color, s.q, s.v - coalesce(r.v, 0) AS rev, s.c - coalesce(r.c, 0) AS cogs
  FROM sold s JOIN product_variants pv ON pv.id = s.variant_id JOIN products p ON p.id = pv.product_id
  LEFT JOIN ret r ON r.variant_id = s.variant_id)
SELECT variant_id, product_name, sku, size, color, CAST(q AS BIGINT) AS total_sold, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       CAST(cogs AS DECIMAL(20,2)) AS total_cogs, CAST(rev - cogs AS DECIMAL(20,2)) AS gross_profit,
       CASE WHEN rev > 0 THEN CAST(round(CAST(100 * (rev - cogs) AS DECIMAL(38,10)) / rev, 2) AS DOUBLE) ELSE 0.0 END AS margin_pct
FROM x ORDER BY gross_profit DESC, variant_id LIMIT 200
