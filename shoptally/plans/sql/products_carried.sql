-- (branch, product) pairs with an active variant actively stocked at an existing branch.
SELECT DISTINCT i.branch_id, p.id, p.name, p.description, p.base_price, p.category_id, p.main_image, p.is_active, p.created_at
FROM inventory i JOIN product_variants v ON v.id = i.variant_id JOIN products p ON p.id = v.product_id
WHERE i.is_active AND v.is_active AND p.is_active AND p.category_id IS NOT NULL AND i.branch_id IN (SELECT id FROM branches)
