-- Sales and refunds per branch and local day, numbered in order, with running takings.
WITH u AS (
  SELECT 'sale' AS kind, id AS document_id, branch_id, sale_date AS "at", receipt_number AS number, NULL AS original_number,
         cashier_id AS staff_id, payment_method AS method, total_amount AS amount
  FROM receipts WHERE sale_date IS NOT NULL
  UNION ALL
  SELECT 'refund', f.id, f.branch_id, f.created_at, f.return_number, r.receipt_number, f.processed_by, f.refund_method, -f.refund_amount
  FROM refunds f LEFT JOIN receipts r ON r.id = f.original_sale_id WHERE f.created_at IS NOT NULL),
d AS (SELECT *, CAST(timezone('Asia/Colombo', "at") AS DATE) AS day FROM u)
SELECT d.kind, d.document_id, d.branch_id, d.day, row_number() OVER w AS entry_no, d."at", d.number, d.original_number,
       coalesce(s.full_name, s.username) AS staff_name, coalesce(d.method, 'cash') AS method, CAST(d.amount AS DECIMAL(10,2)) AS amount,
       CAST(sum(coalesce(d.amount, 0)) OVER (w ROWS UNBOUNDED PRECEDING) AS DECIMAL(20,2)) AS running_total
FROM d LEFT JOIN staff s ON s.id = d.staff_id
WINDOW w AS (PARTITION BY d.branch_id, d.day ORDER BY d."at", d.kind DESC, d.document_id)
