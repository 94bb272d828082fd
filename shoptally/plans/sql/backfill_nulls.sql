-- Cells changed by the backfill of line totals, staff flags and branch contacts.
SELECT DISTINCT 'receipt_lines' AS table_name, id, 'total_price' AS column_name,
       CAST(CAST(unit_price * quantity AS DECIMAL(10,2)) AS VARCHAR) AS new_value
FROM receipt_lines WHERE total_price IS NULL
UNION ALL SELECT 'staff', id, 'is_active', 'true' FROM staff WHERE is_active IS NULL
UNION ALL SELECT 'branches', id, 'address', 'Address pending' FROM branches WHERE address IS NULL OR address = ''
UNION ALL SELECT 'branches', id, 'phone', 'Phone pending' FROM branches WHERE phone IS NULL OR phone = ''
