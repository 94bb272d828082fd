-- One inventory row per (variant, branch), the highest id; rows with a NULL key all survive.
SELECT * FROM inventory i
WHERE i.variant_id IS NULL OR i.branch_id IS NULL
   OR i.id = (SELECT max(j.id) FROM inventory j WHERE j.variant_id = i.variant_id AND j.branch_id = i.branch_id)
