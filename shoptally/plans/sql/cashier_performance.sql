-- Receipts, takings, average basket and refunds per staff member and local month.
WITH u AS (
  SELECT cashier_id AS staff_id, date_trunc('month', CAST(timezone('Asia/Colombo', sale_date) AS DATE)) AS month,
         1 AS r, coalesce(total_amount, 0) AS tk, 0 AS f, CAST(0 AS DECIMAL(10,2)) AS fv
  FROM receipts WHERE cashier_id IS NOT NULL AND sale_date IS NOT NULL
  UNION ALL
  SELECT processed_by, date_trunc('month', CAST(timezone('Asia/Colombo', created_at) AS DATE)), 0, 0, 1, coalesce(refund_amount, 0)
  FROM refunds WHERE processed_by IS NOT NULL AND created_at IS NOT NULL),
a AS (SELECT staff_id, month, sum(r) AS r, sum(tk) AS tk, sum(f) AS f, sum(fv) AS fv FROM u GROUP BY 1, 2)
SELECT a.staff_id, CAST(a.month AS DATE) AS month, coalesce(coalesce(s.full_name, s.username), 'N/A') AS display_name,
       CAST(a.r AS BIGINT) AS receipts, CAST(a.tk AS DECIMAL(20,2)) AS takings,
       CAST(CASE WHEN a.r = 0 THEN 0 ELSE ((CAST(a.tk * 100 AS HUGEINT) * 2 + a.r) // (2 * a.r)) / 100.0 END AS DECIMAL(14,2)) AS avg_basket,
       CAST(a.f AS BIGINT) AS refunds, CAST(a.fv AS DECIMAL(20,2)) AS refund_value
FROM a LEFT JOIN staff s ON s.id = a.staff_id
