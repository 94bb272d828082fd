-- Variants with at least 1% of all units sold, exact counts.
WITH lines AS (SELECT DISTINCT * FROM receipt_lines),
v AS (SELECT variant_id, sum(quantity) AS units FROM lines GROUP BY 1)
SELECT variant_id, CAST(units AS BIGINT) AS units FROM v WHERE units * 100 >= (SELECT sum(units) FROM v)
