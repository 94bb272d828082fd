-- All branches with blanks for missing contact text, default flags and staff counts.
SELECT b.id, b.branch_name, coalesce(b.address, '') AS address, coalesce(b.phone, '') AS phone,
       coalesce(b.receipt_prefix, '') AS receipt_prefix, coalesce(b.is_active, true) AS is_active, b.created_at,
       CAST((SELECT count(DISTINCT s.id) FROM staff s WHERE s.branch_id = b.id) AS BIGINT) AS staff_count
FROM branches b
