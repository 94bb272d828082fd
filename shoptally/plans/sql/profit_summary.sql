-- Profit over local days 2025-01-01 .. 2025-06-30 with refunds counted once per refund line.
WITH lines AS (SELECT DISTINCT * FROM receipt_lines),
s AS (SELECT * FROM receipts WHERE CAST(timezone('Asia/Colombo', sale_date) AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'),
f AS (SELECT * FROM refunds WHERE CAST(timezone('Asia/Colombo', created_at) AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'),
nl AS (SELECT return_id, count(*) AS n FROM refund_lines GROUP BY 1),
sa AS (SELECT count(*) AS n, coalesce(sum(coalesce(total_amount, 0)), 0) AS tot FROM s),
fa AS (SELECT coalesce(sum(coalesce(refund_amount, 0) * greatest(coalesce(nl.n, 0), 1)), 0) AS ret FROM f LEFT JOIN nl ON nl.return_id = f.id),
la AS (SELECT coalesce(sum(coalesce(l.unit_cost * l.quantity, 0)), 0) AS cogs,
              count(*) FILTER (WHERE l.unit_cost IS NULL) AS miss, count(*) AS items
       FROM lines l JOIN s ON s.id = l.sale_id),
ra AS (SELECT coalesce(sum(coalesce(rl.unit_cost * rl.quantity, 0)), 0) AS cogs FROM refund_lines rl JOIN f ON f.id = rl.return_id),
x AS (SELECT sa.n, sa.tot - fa.ret AS rev, la.cogs - ra.cogs AS cogs, fa.ret, la.miss, la.items FROM sa, fa, la, ra)
SELECT CAST(n AS BIGINT) AS total_transactions, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       CAST(cogs AS DECIMAL(20,2)) AS total_cogs, CAST(rev - cogs AS DECIMAL(20,2)) AS gross_profit,
       CASE WHEN rev > 0 THEN CAST(round(CAST(100 * (rev - cogs) AS DECIMAL(38,10)) / rev, 2) AS DOUBLE) ELSE 0.0 END AS margin_pct,
       CAST(ret AS DECIMAL(20,2)) AS total_returns, CAST(miss AS BIGINT) AS items_missing_cost, CAST(items AS BIGINT) AS total_items
FROM x
