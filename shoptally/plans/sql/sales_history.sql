-- Each branch's 500 newest receipts with names and line counts.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY sale_date DESC NULLS LAST, id DESC) AS rank
  FROM receipts WHERE branch_id IS NOT NULL),
n AS (SELECT sale_id, count(DISTINCT id) AS c FROM receipt_lines GROUP BY 1)
SELECT r.branch_id, CAST(r.rank AS INTEGER) AS rank, r.id, r.receipt_number, r.sale_date, b.branch_name,
       coalesce(coalesce(s.full_name, s.username), 'N/A') AS cashier_name, CAST(coalesce(n.c, 0) AS BIGINT) AS item_count,
       coalesce(r.subtotal, r.total_amount) AS subtotal, coalesce(r.discount_amount, 0) AS discount_amount, r.total_amount,
       coalesce(r.payment_method, 'cash') AS payment_method
FROM r LEFT JOIN branches b ON b.id = r.branch_id LEFT JOIN staff s ON s.id = r.cashier_id LEFT JOIN n ON n.sale_id = r.id
WHERE r.rank <= 500
