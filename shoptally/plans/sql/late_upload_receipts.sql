-- Receipts dated over 30 minutes before one of the 100 uploaded just ahead of them, per branch and local day.
WITH s AS (
  SELECT branch_id, sale_date, total_amount,
         epoch_us(max(sale_date) OVER (ORDER BY id ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)) - epoch_us(sale_date) AS delay
  FROM receipts WHERE sale_date IS NOT NULL)
SELECT branch_id, CAST(timezone('Asia/Colombo', sale_date) AS DATE) AS day, count(*) AS receipts,
       count(*) FILTER (delay > 1800000000) AS late_receipts,
       CAST(coalesce(sum(total_amount) FILTER (delay > 1800000000), 0) AS DECIMAL(20,2)) AS late_amount,
       max(delay) FILTER (delay > 1800000000) // 1000000 AS longest_delay_s
FROM s GROUP BY 1, 2 HAVING late_receipts > 0
