-- Search requests answered with their first 50 matching live variants.
WITH req AS (SELECT DISTINCT seq, user_id, body FROM pos_requests WHERE kind = 'search'),
j AS (SELECT r.seq, s.role_id, s.branch_id AS ub, CASE WHEN json_valid(r.body) AND json_type(r.body) = 'OBJECT' THEN r.body END AS b
      FROM req r LEFT JOIN staff s ON s.id = r.user_id),
p AS (SELECT seq, CASE WHEN json_type(b, '$.q') = 'VARCHAR' THEN json_extract_string(b, '$.q') END AS q,
             CASE WHEN role_id = 3 THEN ub WHEN json_type(b, '$.branch_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(b, '$.branch_id') AS BIGINT) END AS atb
      FROM j),
valid AS (SELECT seq, atb, '%' || replace(lower(q), chr(92), chr(92) || chr(92)) || '%' AS pat FROM p
          WHERE q IS NOT NULL AND length(trim(q, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) >= 2),
live AS (SELECT v.id AS variant_id, v.product_id, pr.name, v.sku, v.barcode, coalesce(v.variant_price, pr.base_price) AS price
         FROM product_variants v JOIN products pr ON pr.id = v.product_id WHERE v.is_active AND pr.is_active),
hits AS (SELECT valid.seq, valid.atb, live.* FROM valid JOIN live
         ON coalesce(lower(live.name) LIKE valid.pat ESCAPE chr(92), false) OR coalesce(lower(live.sku) LIKE valid.pat ESCAPE chr(92), false)
         OR coalesce(lower(live.barcode) LIKE valid.pat ESCAPE chr(92), false)),
stock AS (SELECT id AS inventory_id, variant_id, branch_id, stock_qty FROM inventory WHERE is_active),
tot AS (SELECT variant_id, sum(coalesce(stock_qty, 0)) AS total FROM stock GROUP BY 1),
rows AS (
  SELECT h.*, s.inventory_id, s.stock_qty FROM hits h JOIN stock s ON s.variant_id = h.variant_id AND s.branch_id = h.atb WHERE h.atb IS NOT NULL
  UNION ALL
  SELECT h.*, s.inventory_id, s.stock_qty FROM hits h LEFT JOIN stock s ON s.variant_id = h.variant_id WHERE h.atb IS NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY name, variant_id, inventory_id NULLS FIRST) AS rank FROM rows)
SELECT r.seq, CAST(r.rank AS INTEGER) AS rank, r.product_id, r.name, r.variant_id, r.sku, r.barcode, r.price,
       CAST(coalesce(r.stock_qty, 0) AS INTEGER) AS stock_qty, CAST(coalesce(tot.total, 0) AS BIGINT) AS total_stock,
       r.inventory_id IS NOT NULL AS is_active_here
FROM ranked r LEFT JOIN tot ON tot.variant_id = r.variant_id WHERE r.rank <= 50
