-- Top 50 variants by net units over the 30 days up to the as-of instant.
WITH lines AS (SELECT DISTINCT * FROM receipt_lines),
sold AS (
  SELECT l.variant_id, sum(l.quantity) AS q, sum(coalesce(l.quantity * l.unit_price, 0)) AS v
  FROM lines l JOIN receipts r ON r.id = l.sale_id
  WHERE r.sale_date BETWEEN TIMESTAMPTZ '2025-12-01 18:29:59+00' AND TIMESTAMPTZ '2025-12-31 18:29:59+00'
  GROUP BY 1),
ret AS (
  SELECT l.variant_id, sum(rl.quantity) AS q, sum(coalesce(rl.quantity * rl.unit_price, 0)) AS v
  FROM refund_lines rl JOIN refunds f ON f.id = rl.return_id JOIN lines l ON l.id = rl.sale_item_id
  WHERE f.created_at BETWEEN TIMESTAMPTZ '2025-12-01 18:29:59+00' AND TIMESTAMPTZ '2025-12-31 18:29:59+00'
  GROUP BY 1)
SELECT s.variant_id, p.name AS product_name, pv.sku, pv.size, pv.color,
       CAST(s.q - coalesce(r.q, 0) AS BIGINT) AS total_sold, CAST(s.v - coalesce(r.v, 0) AS DECIMAL(20,2)) AS total_revenue
FROM sold s JOIN product_variants pv ON pv.id = s.variant_id JOIN products p ON p.id = pv.product_id
LEFT JOIN ret r ON r.variant_id = s.variant_id
ORDER BY total_sold DESC, s.variant_id LIMIT 50
