-- Net revenue and transactions per local day in 2025-01-01 .. 2025-06-30, days with sales only.
WITH s AS (
  SELECT CAST(timezone('Asia/Colombo', sale_date) AS DATE) AS d, sum(coalesce(total_amount, 0)) AS tot, count(*) AS n
  FROM receipts WHERE CAST(timezone('Asia/Colombo', sale_date) AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
  GROUP BY 1),
r AS (
  SELECT CAST(timezone('Asia/Colombo', created_at) AS DATE) AS d, sum(coalesce(refund_amount, 0)) AS ret
  FROM refunds WHERE CAST(timezone('Asia/Colombo', created_at) AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
  GROUP BY 1)
SELECT s.d AS date, CAST(s.tot - coalesce(r.ret, 0) AS DECIMAL(20,2)) AS revenue, CAST(s.n AS BIGINT) AS transactions
FROM s LEFT JOIN r USING (d)
