-- Receipts each staff member may see under the sales-history policy.
SELECT s.id AS staff_id, s.role_id,
       CAST(CASE WHEN s.role_id = 1 THEN (SELECT count(*) FROM receipts)
                 WHEN s.role_id IN (2, 3) AND s.branch_id IS NOT NULL THEN (SELECT count(*) FROM receipts r WHERE r.branch_id = s.branch_id)
                 ELSE 0 END AS BIGINT) AS visible_receipts
FROM staff s
