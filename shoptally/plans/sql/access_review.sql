WITH policies(policy, table_name, owner, manager, cashier) AS (VALUES
  ('reports', 'receipts', 'all', 'own', 'none'), ('branch_comparison', 'receipts', 'all', 'none', 'none'),
  ('branch_stats', 'receipts', 'all', 'own', 'all'), ('sales_history', 'receipts', 'all', 'own', 'own'),
  ('receipt_lookup', 'receipts', 'all', 'all', 'own'), ('process_returns', 'receipts', 'none', 'none', 'own'),
  ('return_history', 'refunds', 'all', 'own', 'own'), ('stock', 'inventory', 'all', 'own', 'none'),
  ('stock_list', 'inventory', 'all', 'all', 'none'), ('catalog_lookup', 'inventory', 'all', 'all', 'own'),
  ('movements', 'stock_movements', 'all', 'own', 'none')),
counts AS (
  SELECT 'receipts' AS table_name, branch_id, count(*) AS n FROM receipts GROUP BY branch_id
  UNION ALL SELECT 'refunds', branch_id, count(*) FROM refunds GROUP BY branch_id
  UNION ALL SELECT 'inventory', branch_id, count(*) FROM inventory GROUP BY branch_id
  UNION ALL SELECT 'stock_movements', branch_id, count(*) FROM stock_movements GROUP BY branch_id),
scopes AS (
  SELECT s.id AS staff_id, s.branch_id, policy, table_name,
         coalesce(CASE role_id WHEN 1 THEN owner WHEN 2 THEN manager WHEN 3 THEN cashier END, 'none') AS scope
  FROM staff s CROSS JOIN policies)
SELECT staff_id, policy, scope, CAST(coalesce(CASE scope
         WHEN 'all' THEN (SELECT sum(n) FROM counts c WHERE c.table_name = s.table_name)
         WHEN 'own' THEN (SELECT sum(n) FROM counts c WHERE c.table_name = s.table_name AND c.branch_id = s.branch_id) END, 0) AS BIGINT) AS visible_rows
FROM scopes s
