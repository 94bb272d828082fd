-- Active products directly in an existing category.
SELECT p.id, p.name, p.description, p.base_price, p.category_id
FROM products p WHERE p.is_active AND p.category_id IN (SELECT id FROM categories)
