-- Newest 20 receipts whose number contains '0012', ignoring case.
SELECT r.id, r.receipt_number, r.sale_date, r.total_amount, b.branch_name
FROM receipts r LEFT JOIN branches b ON b.id = r.branch_id
WHERE r.receipt_number ILIKE '%0012%' ESCAPE chr(92)
ORDER BY r.sale_date DESC NULLS LAST, r.id DESC LIMIT 20
