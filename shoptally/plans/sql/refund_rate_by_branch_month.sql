-- Refunds per receipt and refunded share of takings, per branch and local month.
WITH u AS (
  SELECT branch_id, timezone('Asia/Colombo', sale_date) AS "at", 1 AS r, 0 AS f, coalesce(total_amount, 0) AS taken, 0 AS given
  FROM receipts WHERE sale_date IS NOT NULL
  UNION ALL
  SELECT branch_id, timezone('Asia/Colombo', created_at), 0, 1, 0, coalesce(refund_amount, 0) FROM refunds WHERE created_at IS NOT NULL)
SELECT branch_id, CAST(date_trunc('month', "at") AS DATE) AS month, CAST(sum(r) AS BIGINT) AS receipts, CAST(sum(f) AS BIGINT) AS refunds,
       CAST(sum(taken) AS DECIMAL(20,2)) AS takings, CAST(sum(given) AS DECIMAL(20,2)) AS refunded,
       CAST(sum(f) AS DOUBLE) / nullif(sum(r), 0) AS refund_rate,
       CAST(sum(given) AS DOUBLE) / nullif(CAST(sum(taken) AS DOUBLE), 0) AS refunded_share
FROM u GROUP BY 1, 2
