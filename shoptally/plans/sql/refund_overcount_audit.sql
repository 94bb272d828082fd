-- Refunds per local day counted once and once per refund line.
WITH n AS (SELECT return_id, count(*) AS c FROM refund_lines GROUP BY 1),
f AS (SELECT CAST(timezone('Asia/Colombo', created_at) AS DATE) AS day, coalesce(refund_amount, 0) AS amt, coalesce(n.c, 0) AS c
      FROM refunds LEFT JOIN n ON n.return_id = refunds.id)
SELECT day, CAST(sum(amt) AS DECIMAL(20,2)) AS refunds_once, CAST(sum(amt * greatest(c, 1)) AS DECIMAL(20,2)) AS refunds_multiplied,
       CAST(sum(amt * greatest(c, 1)) - sum(amt) AS DECIMAL(20,2)) AS overcount, CAST(count(*) FILTER (WHERE c >= 2) AS BIGINT) AS multi_line_refunds
FROM f GROUP BY day
