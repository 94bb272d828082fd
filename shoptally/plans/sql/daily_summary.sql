-- Today's totals at 2025-12-31 23:59:59 Asia/Colombo over all branches.
WITH s AS (
  SELECT count(*) AS n, coalesce(sum(coalesce(total_amount, 0)), 0) AS tot,
         coalesce(sum(coalesce(discount_amount, 0)), 0) AS disc
  FROM receipts WHERE CAST(timezone('Asia/Colombo', sale_date) AS DATE) = DATE '2025-12-31'),
r AS (
  SELECT coalesce(sum(coalesce(refund_amount, 0)), 0) AS ret
  FROM refunds WHERE CAST(timezone('Asia/Colombo', created_at) AS DATE) = DATE '2025-12-31')
SELECT CAST(n AS BIGINT) AS total_transactions, CAST(tot - ret AS DECIMAL(20,2)) AS total_revenue,
       CAST(disc AS DECIMAL(20,2)) AS total_discounts,
       CAST(CASE WHEN n = 0 THEN 0 ELSE round(CAST(tot AS DECIMAL(38,6)) / n, 2) END AS DECIMAL(14,2)) AS avg_sale,
       CAST(ret AS DECIMAL(20,2)) AS total_returns
FROM s, r
