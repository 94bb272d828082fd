-- Rows whose foreign key names no existing row.
SELECT DISTINCT * FROM (
  SELECT 'staff' AS table_name, 'branch_id' AS column_name, id, branch_id AS missing_value FROM staff WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT id FROM branches WHERE id IS NOT NULL)
  UNION ALL SELECT 'inventory', 'branch_id', id, branch_id FROM inventory WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT id FROM branches WHERE id IS NOT NULL)
  UNION ALL SELECT 'receipts', 'branch_id', id, branch_id FROM receipts WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT id FROM branches WHERE id IS NOT NULL)
  UNION ALL SELECT 'refunds', 'branch_id', id, branch_id FROM refunds WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT id FROM branches WHERE id IS NOT NULL)
  UNION ALL SELECT 'receipts', 'cashier_id', id, cashier_id FROM receipts WHERE cashier_id IS NOT NULL AND cashier_id NOT IN (SELECT id FROM staff WHERE id IS NOT NULL)
  UNION ALL SELECT 'refunds', 'processed_by', id, processed_by FROM refunds WHERE processed_by IS NOT NULL AND processed_by NOT IN (SELECT id FROM staff WHERE id IS NOT NULL)
  UNION ALL SELECT 'categories', 'parent_id', id, parent_id FROM categories WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM categories WHERE id IS NOT NULL)
  UNION ALL SELECT 'products', 'category_id', id, category_id FROM products WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories WHERE id IS NOT NULL)
  UNION ALL SELECT 'receipts', 'discount_id', id, discount_id FROM receipts WHERE discount_id IS NOT NULL AND discount_id NOT IN (SELECT id FROM discounts WHERE id IS NOT NULL)
  UNION ALL SELECT 'product_variants', 'product_id', id, product_id FROM product_variants WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
  UNION ALL SELECT 'inventory', 'variant_id', id, variant_id FROM inventory WHERE variant_id IS NOT NULL AND variant_id NOT IN (SELECT id FROM product_variants WHERE id IS NOT NULL)
  UNION ALL SELECT 'receipt_lines', 'variant_id', id, variant_id FROM receipt_lines WHERE variant_id IS NOT NULL AND variant_id NOT IN (SELECT id FROM product_variants WHERE id IS NOT NULL)
  UNION ALL SELECT 'receipt_lines', 'sale_id', id, sale_id FROM receipt_lines WHERE sale_id IS NOT NULL AND sale_id NOT IN (SELECT id FROM receipts WHERE id IS NOT NULL)
  UNION ALL SELECT 'refunds', 'original_sale_id', id, original_sale_id FROM refunds WHERE original_sale_id IS NOT NULL AND original_sale_id NOT IN (SELECT id FROM receipts WHERE id IS NOT NULL)
  UNION ALL SELECT 'refund_lines', 'sale_item_id', id, sale_item_id FROM refund_lines WHERE sale_item_id IS NOT NULL AND sale_item_id NOT IN (SELECT id FROM receipt_lines WHERE id IS NOT NULL)
  UNION ALL SELECT 'refund_lines', 'return_id', id, return_id FROM refund_lines WHERE return_id IS NOT NULL AND return_id NOT IN (SELECT id FROM refunds WHERE id IS NOT NULL))
