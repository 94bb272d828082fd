-- Receipts with a missing, shared or unexpected receipt number.
WITH e AS (
  SELECT r.id, r.receipt_number,
         CASE WHEN b.receipt_prefix IS NULL OR b.receipt_prefix = '' THEN 'TG' ELSE b.receipt_prefix END || '-' ||
         CASE WHEN length(CAST(r.id AS VARCHAR)) >= 6 THEN CAST(r.id AS VARCHAR) ELSE lpad(CAST(r.id AS VARCHAR), 6, '0') END AS expected,
         count(*) OVER (PARTITION BY r.receipt_number) AS n
  FROM receipts r LEFT JOIN branches b ON b.id = r.branch_id),
x AS (SELECT id, receipt_number, expected,
             CASE WHEN receipt_number IS NULL THEN 'missing' WHEN n > 1 THEN 'duplicate'
                  WHEN receipt_number <> expected THEN 'mismatch' END AS issue FROM e)
SELECT * FROM x WHERE issue IS NOT NULL
