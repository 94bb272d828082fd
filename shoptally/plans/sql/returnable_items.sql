-- Per sale line of an existing receipt: units already returned and still returnable.
WITH lines AS (SELECT DISTINCT * FROM receipt_lines),
ret AS (SELECT sale_item_id, sum(quantity) AS q FROM refund_lines GROUP BY 1)
SELECT l.id AS sale_item_id, l.sale_id, r.receipt_number, l.variant_id, l.quantity, l.unit_price,
       CAST(coalesce(ret.q, 0) AS BIGINT) AS already_returned, CAST(l.quantity - coalesce(ret.q, 0) AS BIGINT) AS returnable_qty
FROM lines l JOIN receipts r ON r.id = l.sale_id LEFT JOIN ret ON ret.sale_item_id = l.id
