-- Carts still parked after hold, resume and discard requests in seq order.
WITH req AS (SELECT DISTINCT seq, ts, user_id, kind, body FROM pos_requests WHERE kind IN ('hold', 'resume', 'discard')),
j AS (SELECT r.*, s.branch_id AS ub, CASE WHEN json_valid(r.body) AND json_type(r.body) = 'OBJECT' THEN r.body END AS b
      FROM req r JOIN staff s ON s.id = r.user_id AND s.role_id = 3),
holds AS (SELECT seq, ts, user_id, ub AS branch_id, json_extract_string(b, '$.customer_note') AS customer_note,
                 json_array_length(json_extract(b, '$.cart')) AS n
          FROM j WHERE kind = 'hold' AND b IS NOT NULL AND json_type(b, '$.cart') = 'ARRAY' AND json_array_length(json_extract(b, '$.cart')) > 0),
acts AS (SELECT seq, ub, CAST(json_extract(b, '$.held_id') AS BIGINT) AS held_id FROM j
         WHERE kind IN ('resume', 'discard') AND b IS NOT NULL AND json_type(b, '$.held_id') IN ('BIGINT', 'UBIGINT')),
removed AS (SELECT DISTINCT h.seq FROM holds h JOIN acts a ON a.held_id = h.seq AND a.seq > h.seq AND a.ub = h.branch_id)
SELECT h.seq AS id, h.branch_id, h.customer_note, h.ts AS created_at, CAST(h.n AS INTEGER) AS item_count,
       coalesce(s.full_name, s.username) AS held_by
FROM holds h LEFT JOIN staff s ON s.id = h.user_id WHERE h.seq NOT IN (SELECT seq FROM removed)
