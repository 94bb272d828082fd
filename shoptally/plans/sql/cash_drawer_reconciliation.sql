-- Cash, card and other takings and cash refunds per branch and local day.
WITH u AS (
  SELECT branch_id, CAST(timezone('Asia/Colombo', sale_date) AS DATE) AS day, coalesce(payment_method, 'cash') AS m,
         coalesce(total_amount, 0) AS tot, coalesce(amount_tendered, total_amount) AS tend, coalesce(change_amount, 0) AS chg,
         CAST(0 AS DECIMAL(10,2)) AS cref
  FROM receipts
  UNION ALL
  SELECT branch_id, CAST(timezone('Asia/Colombo', created_at) AS DATE), NULL, 0, 0, 0,
         CASE WHEN coalesce(refund_method, 'cash') = 'cash' THEN coalesce(refund_amount, 0) ELSE 0 END
  FROM refunds)
SELECT branch_id, day,
       CAST(coalesce(sum(CASE WHEN m = 'cash' THEN tot END), 0) AS DECIMAL(20,2)) AS cash_sales,
       CAST(coalesce(sum(CASE WHEN m = 'cash' THEN tend END), 0) AS DECIMAL(20,2)) AS tendered,
       CAST(coalesce(sum(CASE WHEN m = 'cash' THEN chg END), 0) AS DECIMAL(20,2)) AS change_given,
       CAST(coalesce(sum(CASE WHEN m = 'card' THEN tot END), 0) AS DECIMAL(20,2)) AS card_sales,
       CAST(coalesce(sum(CASE WHEN m IS NOT NULL AND m NOT IN ('cash', 'card') THEN tot END), 0) AS DECIMAL(20,2)) AS other_sales,
       CAST(sum(cref) AS DECIMAL(20,2)) AS cash_refunds,
       CAST(coalesce(sum(CASE WHEN m = 'cash' THEN tot END), 0) - sum(cref) AS DECIMAL(20,2)) AS net_cash
FROM u GROUP BY branch_id, day
