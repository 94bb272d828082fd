-- Per branch: gross revenue and transactions today, and active low-stock inventory rows.
WITH s AS (SELECT branch_id, sum(coalesce(total_amount, 0)) AS rev, count(*) AS n FROM receipts
           WHERE CAST(timezone('Asia/Colombo', sale_date) AS DATE) = DATE '2025-12-31' GROUP BY 1),
l AS (SELECT branch_id, count(*) AS n FROM inventory
      WHERE is_active AND stock_qty <= coalesce(low_stock_threshold, 5) GROUP BY 1)
SELECT b.id AS branch_id, CAST(coalesce(s.rev, 0) AS DECIMAL(20,2)) AS today_revenue,
       CAST(coalesce(s.n, 0) AS BIGINT) AS today_transactions, CAST(coalesce(l.n, 0) AS BIGINT) AS low_stock_count
FROM branches b LEFT JOIN s ON s.branch_id = b.id LEFT JOIN l ON l.branch_id = b.id
