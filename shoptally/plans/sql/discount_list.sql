-- Active discounts.
SELECT id, name, type, value, min_amount, is_active, created_at FROM discounts WHERE is_active
