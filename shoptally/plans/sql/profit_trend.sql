-- Net revenue, cost and profit per local day over 365 days, refunds counted once per refund line.
WITH lines AS (SELECT DISTINCT * FROM receipt_lines),
s AS (SELECT * FROM receipts WHERE sale_date BETWEEN TIMESTAMPTZ '2024-12-31 18:29:59+00' AND TIMESTAMPTZ '2025-12-31 18:29:59+00'),
f AS (SELECT * FROM refunds WHERE created_at BETWEEN TIMESTAMPTZ '2024-12-31 18:29:59+00' AND TIMESTAMPTZ '2025-12-31 18:29:59+00'),
nl AS (SELECT return_id, count(*) AS n FROM refund_lines GROUP BY 1),
u AS (
  SELECT CAST(timezone('Asia/Colombo', sale_date) AS DATE) AS d, coalesce(total_amount, 0) AS rev, CAST(0 AS DECIMAL(20,2)) AS cogs FROM s
  UNION ALL
  SELECT CAST(timezone('Asia/Colombo', s.sale_date) AS DATE), 0, coalesce(l.unit_cost * l.quantity, 0) FROM lines l JOIN s ON s.id = l.sale_id
  UNION ALL
  SELECT CAST(timezone('Asia/Colombo', created_at) AS DATE), -coalesce(refund_amount, 0) * greatest(coalesce(nl.n, 0), 1), 0
  FROM f LEFT JOIN nl ON nl.return_id = f.id
  UNION ALL
  SELECT CAST(timezone('Asia/Colombo', f.created_at) AS DATE), 0, -coalesce(rl.unit_cost * rl.quantity, 0)
  FROM refund_lines rl JOIN f ON f.id = rl.return_id)
SELECT d AS date, CAST(sum(rev) AS DECIMAL(20,2)) AS revenue, CAST(sum(cogs) AS DECIMAL(20,2)) AS cogs,
       CAST(sum(rev) - sum(cogs) AS DECIMAL(20,2)) AS profit
FROM u GROUP BY d
