-- Duplicate categories (same parent, same trimmed case-folded name) and what is repointed to the original.
WITH c AS (SELECT id, coalesce(parent_id, -1) AS p, lower(trim(name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS nm FROM categories),
g AS (SELECT p, nm, min(id) AS original_id FROM c GROUP BY 1, 2),
d AS (SELECT c.id AS duplicate_id, g.original_id FROM c JOIN g USING (p, nm) WHERE c.id <> g.original_id)
SELECT d.duplicate_id, d.original_id,
       CAST((SELECT count(*) FROM products WHERE category_id = d.duplicate_id) AS BIGINT) AS products_repointed,
       CAST((SELECT count(*) FROM categories WHERE parent_id = d.duplicate_id) AS BIGINT) AS children_repointed
FROM d
