-- Staff with a known role, role and branch names.
SELECT s.id, s.username, s.full_name,
       CASE s.role_id WHEN 1 THEN 'Owner' WHEN 2 THEN 'Manager' WHEN 3 THEN 'Cashier' END AS role_name,
       s.branch_id, b.branch_name, s.is_active, s.created_at
FROM staff s LEFT JOIN branches b ON b.id = s.branch_id WHERE s.role_id IN (1, 2, 3)
