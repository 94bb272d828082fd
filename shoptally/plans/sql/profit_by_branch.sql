-- Active branches' net revenue, cost and profit over 365 days, refunds counted once per refund line.
WITH lines AS (SELECT DISTINCT * FROM receipt_lines),
s AS (SELECT * FROM receipts WHERE sale_date BETWEEN TIMESTAMPTZ '2024-12-31 18:29:59+00' AND TIMESTAMPTZ '2025-12-31 18:29:59+00'),
f AS (SELECT * FROM refunds WHERE created_at BETWEEN TIMESTAMPTZ '2024-12-31 18:29:59+00' AND TIMESTAMPTZ '2025-12-31 18:29:59+00'),
nl AS (SELECT return_id, count(*) AS n FROM refund_lines GROUP BY 1),
u AS (
  SELECT branch_id, 1 AS txn, coalesce(total_amount, 0) AS rev, CAST(0 AS DECIMAL(20,2)) AS cogs FROM s
  UNION ALL
  SELECT s.branch_id, 0, 0, coalesce(l.unit_cost * l.quantity, 0) FROM lines l JOIN s ON s.id = l.sale_id
  UNION ALL
  SELECT branch_id, 0, -coalesce(refund_amount, 0) * greatest(coalesce(nl.n, 0), 1), 0 FROM f LEFT JOIN nl ON nl.return_id = f.id
  UNION ALL
  SELECT f.branch_id, 0, 0, -coalesce(rl.unit_cost * rl.quantity, 0) FROM refund_lines rl JOIN f ON f.id = rl.return_id),
a AS (SELECT branch_id, sum(txn) AS txn, sum(rev) AS rev, sum(cogs) AS cogs FROM u GROUP BY 1),
x AS (SELECT b.id AS branch_id, b.branch_name, coalesce(a.txn, 0) AS txn, coalesce(a.rev, 0) AS rev, coalesce(a.cogs, 0) AS cogs
      FROM branches b LEFT JOIN a ON a.branch_id = b.id WHERE coalesce(b.is_active, true))
SELECT branch_id, branch_name, CAST(txn AS BIGINT) AS total_transactions, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       CAST(cogs AS DECIMAL(20,2)) AS total_cogs, CAST(rev - cogs AS DECIMAL(20,2)) AS gross_profit,
       CASE WHEN rev > 0 THEN CAST(round(CAST(100 * (rev - cogs) AS DECIMAL(38,10)) / rev, 2) AS DOUBLE) ELSE 0.0 END AS margin_pct
FROM x
