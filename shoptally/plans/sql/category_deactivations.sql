-- Categories 1 and 3 and their direct children deactivated; others keep their flag.
SELECT id, CASE WHEN id IN (1, 3) OR parent_id IN (1, 3) THEN false ELSE is_active END AS is_active FROM categories
