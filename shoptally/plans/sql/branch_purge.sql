-- Inactive branches: purged unless staff, sales or refunds refer to them.
SELECT b.id,
       NOT (EXISTS (SELECT 1 FROM staff s WHERE s.branch_id = b.id) OR EXISTS (SELECT 1 FROM receipts r WHERE r.branch_id = b.id)
            OR EXISTS (SELECT 1 FROM refunds f WHERE f.branch_id = b.id)) AS purged,
       CASE WHEN EXISTS (SELECT 1 FROM staff s WHERE s.branch_id = b.id) THEN 'staff'
            WHEN EXISTS (SELECT 1 FROM receipts r WHERE r.branch_id = b.id) THEN 'sales'
            WHEN EXISTS (SELECT 1 FROM refunds f WHERE f.branch_id = b.id) THEN 'returns' END AS blocker,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM staff s WHERE s.branch_id = b.id) OR EXISTS (SELECT 1 FROM receipts r WHERE r.branch_id = b.id)
                  OR EXISTS (SELECT 1 FROM refunds f WHERE f.branch_id = b.id) THEN 0
                 ELSE (SELECT count(*) FROM inventory i WHERE i.branch_id = b.id) END AS BIGINT) AS inventory_rows_removed
FROM branches b WHERE b.is_active = false
