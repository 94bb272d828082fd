-- For each product, the ten products most often on the same receipt.
WITH b AS (
  SELECT DISTINCT l.sale_id, v.product_id FROM receipt_lines l JOIN product_variants v ON v.id = l.variant_id
  WHERE v.product_id IS NOT NULL AND l.sale_id IN (SELECT id FROM receipts)),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id, y.product_id AS partner_id, count(*) AS together
      FROM b x JOIN b y ON x.sale_id = y.sale_id AND x.product_id <> y.product_id GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY together DESC, partner_id) AS rank FROM p)
SELECT k.product_id, k.partner_id, CAST(k.rank AS INTEGER) AS rank, k.together, CAST(k.together AS DOUBLE) / a.n AS confidence,
       CAST(k.together AS DOUBLE) * (SELECT count(DISTINCT sale_id) FROM b) / (a.n * c.n) AS lift
FROM k JOIN n a ON a.product_id = k.product_id JOIN n c ON c.product_id = k.partner_id WHERE k.rank <= 10
