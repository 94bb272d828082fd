-- Uses and cost of each discount per local month.
SELECT r.discount_id, CAST(date_trunc('month', CAST(timezone('Asia/Colombo', r.sale_date) AS DATE)) AS DATE) AS month, d.name,
       CAST(count(*) AS BIGINT) AS uses, CAST(sum(coalesce(r.discount_amount, 0)) AS DECIMAL(20,2)) AS discount_total,
       CAST(sum(coalesce(r.subtotal, r.total_amount)) AS DECIMAL(20,2)) AS subtotal_total,
       CAST(sum(coalesce(r.total_amount, 0)) AS DECIMAL(20,2)) AS revenue
FROM receipts r LEFT JOIN discounts d ON d.id = r.discount_id WHERE r.discount_id IS NOT NULL GROUP BY 1, 2, 3
