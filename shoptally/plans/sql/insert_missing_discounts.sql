-- Standard discounts: present before, and the matching or newly inserted id.
WITH seeds(seed, type, value, min_amount) AS (VALUES (1, 'percentage', 10, 0), (2, 'percentage', 20, 5000),
                                                    (3, 'fixed', 500, 2000), (4, 'fixed', 1000, 5000)),
m AS (SELECT s.seed, min(d.id) AS found FROM seeds s LEFT JOIN discounts d
      ON d.type = s.type AND d.value = s.value AND coalesce(d.min_amount, 0) = s.min_amount GROUP BY s.seed)
SELECT seed, found IS NOT NULL AS present_before,
       CAST(coalesce(found, (SELECT max(id) FROM discounts) +
            sum(CASE WHEN found IS NULL THEN 1 ELSE 0 END) OVER (ORDER BY seed)) AS BIGINT) AS discount_id
FROM m
