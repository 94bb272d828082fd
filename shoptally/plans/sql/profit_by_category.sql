-- Revenue, cost and profit per current product category over 365 days.
WITH lines AS (SELECT DISTINCT * FROM receipt_lines),
dims AS (SELECT pv.id AS variant_id, c.id AS category_id, c.name AS category_name
         FROM product_variants pv JOIN products p ON p.id = pv.product_id JOIN categories c ON c.id = p.category_id),
sold AS (
  SELECT d.category_id, d.category_name, sum(l.quantity) AS q, sum(coalesce(l.quantity * l.unit_price, 0)) AS v,
         sum(coalesce(l.unit_cost * l.quantity, 0)) AS c
  FROM lines l JOIN receipts r ON r.id = l.sale_id JOIN dims d ON d.variant_id = l.variant_id
  WHERE r.sale_date BETWEEN TIMESTAMPTZ '2024-12-31 18:29:59+00' AND TIMESTAMPTZ '2025-12-31 18:29:59+00' GROUP BY 1, 2),
ret AS (
  SELECT d.category_id, sum(coalesce(rl.quantity * rl.unit_price, 0)) AS v, sum(coalesce(rl.unit_cost * rl.quantity, 0)) AS c
  FROM refund_lines rl JOIN refunds f ON f.id = rl.return_id JOIN lines l ON l.id = rl.sale_item_id JOIN dims d ON d.variant_id = l.variant_id
  WHERE f.created_at BETWEEN TIMESTAMPTZ '2024-12-31 18:29:59+00' AND TIMESTAMPTZ '2025-12-31 18:29:59+00' GROUP BY 1),
x AS (SELECT s.category_id, s.category_name, s.q, s.v - coalesce(r.v, 0) AS rev, s.c - coalesce(r.c, 0) AS cogs
      FROM sold s LEFT JOIN ret r USING (category_id))
SELECT category_id, category_name, CAST(q AS BIGINT) AS total_sold, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       CAST(cogs AS DECIMAL(20,2)) AS total_cogs, CAST(rev - cogs AS DECIMAL(20,2)) AS gross_profit,
       CASE WHEN rev > 0 THEN CAST(round(CAST(100 * (rev - cogs) AS DECIMAL(38,10)) / rev, 2) AS DOUBLE) ELSE 0.0 END AS margin_pct
FROM x
