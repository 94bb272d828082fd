-- Completed transfers between each two branches per local month, with units and known cost.
WITH c AS (SELECT DISTINCT ON (reference_id) reference_id, unit_cost FROM stock_movements
           WHERE movement_type = 'transfer_out' AND reference_id IS NOT NULL ORDER BY reference_id, id)
SELECT t.from_branch_id, t.to_branch_id, CAST(date_trunc('month', timezone('Asia/Colombo', t.created_at)) AS DATE) AS month,
       count(*) AS transfers, CAST(sum(t.quantity) AS BIGINT) AS units,
       CAST(sum(coalesce(t.quantity * c.unit_cost, 0)) AS DECIMAL(20,2)) AS cost,
       count(*) FILTER (c.unit_cost IS NULL) AS transfers_without_cost
FROM stock_transfers t LEFT JOIN c ON c.reference_id = t.id
WHERE t.status = 'completed' AND t.from_branch_id IS NOT NULL AND t.to_branch_id IS NOT NULL AND t.created_at IS NOT NULL
GROUP BY 1, 2, 3
