-- Signed stock movements against the change from opening to closing stock.
WITH o AS (SELECT variant_id, branch_id, arg_max(coalesce(stock_qty, 0), id) AS q FROM opening_stock GROUP BY 1, 2),
c AS (SELECT variant_id, branch_id, arg_max(coalesce(stock_qty, 0), id) AS q FROM inventory GROUP BY 1, 2),
m AS (SELECT variant_id, branch_id, sum(CASE WHEN movement_type = 'transfer_out' THEN -quantity ELSE quantity END) AS q
      FROM stock_movements GROUP BY 1, 2),
p AS (SELECT variant_id, branch_id FROM o UNION SELECT variant_id, branch_id FROM c UNION SELECT variant_id, branch_id FROM m),
j AS (SELECT variant_id, branch_id, CAST(coalesce(o.q, 0) AS BIGINT) AS opening_qty, CAST(coalesce(m.q, 0) AS BIGINT) AS net_movement,
             CAST(coalesce(c.q, 0) AS BIGINT) AS closing_qty
      FROM p LEFT JOIN o USING (variant_id, branch_id) LEFT JOIN c USING (variant_id, branch_id) LEFT JOIN m USING (variant_id, branch_id)
      WHERE variant_id IS NOT NULL AND branch_id IS NOT NULL)
SELECT *, closing_qty - opening_qty - net_movement AS difference, closing_qty - opening_qty = net_movement AS balanced FROM j
