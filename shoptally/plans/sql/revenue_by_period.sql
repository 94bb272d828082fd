-- Net revenue and transactions per local day over the 365 days up to the as-of instant.
WITH u AS (
  SELECT CAST(timezone('Asia/Colombo', sale_date) AS DATE) AS d, coalesce(total_amount, 0) AS amt, 1 AS txn
  FROM receipts WHERE sale_date BETWEEN TIMESTAMPTZ '2024-12-31 18:29:59+00' AND TIMESTAMPTZ '2025-12-31 18:29:59+00'
  UNION ALL
  SELECT CAST(timezone('Asia/Colombo', created_at) AS DATE), -coalesce(refund_amount, 0), 0
  FROM refunds WHERE created_at BETWEEN TIMESTAMPTZ '2024-12-31 18:29:59+00' AND TIMESTAMPTZ '2025-12-31 18:29:59+00')
SELECT d AS date, CAST(sum(amt) AS DECIMAL(20,2)) AS revenue, CAST(sum(txn) AS BIGINT) AS transactions
FROM u GROUP BY d
