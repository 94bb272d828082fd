-- Each branch's 1000 newest refunds with the original receipt number, names and line counts.
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY created_at DESC NULLS LAST, id DESC) AS rank FROM refunds),
n AS (SELECT return_id, count(*) AS c FROM refund_lines GROUP BY 1)
SELECT f.branch_id, CAST(f.rank AS INTEGER) AS rank, f.id, f.return_number, f.original_sale_id,
       r.receipt_number AS original_receipt_number, b.branch_name, coalesce(s.full_name, s.username) AS processed_by_name,
       f.refund_amount, f.refund_method, f.reason, f.created_at, CAST(coalesce(n.c, 0) AS BIGINT) AS item_count
FROM f LEFT JOIN receipts r ON r.id = f.original_sale_id LEFT JOIN branches b ON b.id = f.branch_id
LEFT JOIN staff s ON s.id = f.processed_by LEFT JOIN n ON n.return_id = f.id
WHERE f.rank <= 1000
