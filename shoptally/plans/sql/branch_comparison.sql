-- Active branches with today's and the last 30 days' net revenue.
WITH u AS (
  SELECT branch_id, sale_date AS ts, coalesce(total_amount, 0) AS amt, 1 AS txn FROM receipts
  UNION ALL
  SELECT branch_id, created_at, -coalesce(refund_amount, 0), 0 FROM refunds),
a AS (
  SELECT branch_id,
         sum(CASE WHEN CAST(timezone('Asia/Colombo', ts) AS DATE) = DATE '2025-12-31' THEN amt END) AS today,
         sum(CASE WHEN CAST(timezone('Asia/Colombo', ts) AS DATE) = DATE '2025-12-31' THEN txn END) AS ntoday,
         sum(CASE WHEN ts BETWEEN TIMESTAMPTZ '2025-12-01 18:29:59+00' AND TIMESTAMPTZ '2025-12-31 18:29:59+00' THEN amt END) AS month
  FROM u GROUP BY branch_id)
SELECT b.id, b.branch_name, CAST(coalesce(a.today, 0) AS DECIMAL(20,2)) AS today_revenue,
       CAST(coalesce(a.ntoday, 0) AS BIGINT) AS today_transactions, CAST(coalesce(a.month, 0) AS DECIMAL(20,2)) AS month_revenue
FROM branches b LEFT JOIN a ON a.branch_id = b.id
WHERE coalesce(b.is_active, true)
