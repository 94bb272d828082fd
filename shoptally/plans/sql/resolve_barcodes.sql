-- Scan requests resolved to live variants, prices and stock at the scanning branch.
WITH req AS (SELECT DISTINCT seq, user_id, body FROM pos_requests WHERE kind = 'scan'),
j AS (SELECT r.seq, s.role_id, s.branch_id AS ub, CASE WHEN json_valid(r.body) THEN r.body END AS b FROM req r LEFT JOIN staff s ON s.id = r.user_id),
p AS (SELECT seq,
             coalesce(json_type(b) = 'OBJECT' AND json_type(b, '$.barcode') = 'VARCHAR', false) AS valid,
             regexp_replace(json_extract_string(b, '$.barcode'), '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g') AS code,
             CASE WHEN role_id = 3 THEN ub WHEN json_type(b, '$.branch_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(b, '$.branch_id') AS BIGINT) END AS atb
      FROM j),
live AS (SELECT v.barcode, arg_min(v.id, v.id) AS variant_id FROM product_variants v JOIN products pr ON pr.id = v.product_id
         WHERE v.is_active AND pr.is_active AND v.barcode IS NOT NULL GROUP BY 1),
inv AS (SELECT variant_id, branch_id, arg_max(stock_qty, id) AS q FROM inventory WHERE variant_id IS NOT NULL AND branch_id IS NOT NULL GROUP BY 1, 2),
low AS (SELECT variant_id, arg_min(q, branch_id) AS q FROM inv GROUP BY 1),
f AS (SELECT p.seq, v.id AS variant_id, v.product_id, pr.name, v.sku, v.size, v.color, p.code AS barcode,
             coalesce(v.variant_price, pr.base_price) AS price,
             CAST(CASE WHEN p.atb IS NOT NULL THEN coalesce(i.q, 0) ELSE coalesce(low.q, 0) END AS INTEGER) AS stock_qty
      FROM p JOIN live ON live.barcode = p.code JOIN product_variants v ON v.id = live.variant_id JOIN products pr ON pr.id = v.product_id
      LEFT JOIN inv i ON i.variant_id = v.id AND i.branch_id = p.atb LEFT JOIN low ON low.variant_id = v.id
      WHERE p.valid)
SELECT p.seq, CASE WHEN NOT p.valid THEN 'invalid' WHEN f.variant_id IS NULL THEN 'not_found' ELSE 'found' END AS status,
       f.product_id, f.name, f.variant_id, f.sku, f.size, f.color, f.barcode, f.price, f.stock_qty
FROM p LEFT JOIN f ON f.seq = p.seq
