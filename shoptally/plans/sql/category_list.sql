-- Active categories by parent (roots last), then name, then id.
SELECT CAST(row_number() OVER (ORDER BY parent_id ASC NULLS LAST, name COLLATE "binary", id) AS INTEGER) AS position,
       id, name, parent_id, size_chart_json, size_chart_image, created_at
FROM categories WHERE is_active
