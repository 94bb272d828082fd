-- Daily summary measures per branch and local day over the whole history.
WITH u AS (
  SELECT branch_id, CAST(timezone('Asia/Colombo', sale_date) AS DATE) AS day, 1 AS txn,
         coalesce(total_amount, 0) AS tot, coalesce(discount_amount, 0) AS disc, CAST(0 AS DECIMAL(10,2)) AS ret
  FROM receipts WHERE sale_date IS NOT NULL
  UNION ALL
  SELECT branch_id, CAST(timezone('Asia/Colombo', created_at) AS DATE), 0, 0, 0, coalesce(refund_amount, 0)
  FROM refunds WHERE created_at IS NOT NULL)
SELECT branch_id, day, CAST(sum(txn) AS BIGINT) AS transactions, CAST(sum(tot) - sum(ret) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(disc) AS DECIMAL(20,2)) AS discounts, CAST(sum(ret) AS DECIMAL(20,2)) AS returns
FROM u GROUP BY branch_id, day
