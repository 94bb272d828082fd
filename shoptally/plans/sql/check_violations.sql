-- Rows breaking a NOT NULL, CHECK or text-length rule.
SELECT DISTINCT * FROM (
  SELECT 'branches' AS table_name, 'branch_name' AS column_name, 'not_null' AS rule, id FROM branches WHERE branch_name IS NULL
  UNION ALL SELECT 'staff', 'username', 'not_null', id FROM staff WHERE username IS NULL
  UNION ALL SELECT 'categories', 'name', 'not_null', id FROM categories WHERE name IS NULL
  UNION ALL SELECT 'discounts', 'name', 'not_null', id FROM discounts WHERE name IS NULL
  UNION ALL SELECT 'discounts', 'type', 'not_null', id FROM discounts WHERE type IS NULL
  UNION ALL SELECT 'discounts', 'value', 'not_null', id FROM discounts WHERE value IS NULL
  UNION ALL SELECT 'products', 'name', 'not_null', id FROM products WHERE name IS NULL
  UNION ALL SELECT 'products', 'base_price', 'not_null', id FROM products WHERE base_price IS NULL
  UNION ALL SELECT 'product_variants', 'sku', 'not_null', id FROM product_variants WHERE sku IS NULL
  UNION ALL SELECT 'receipts', 'total_amount', 'not_null', id FROM receipts WHERE total_amount IS NULL
  UNION ALL SELECT 'receipt_lines', 'quantity', 'not_null', id FROM receipt_lines WHERE quantity IS NULL
  UNION ALL SELECT 'receipt_lines', 'unit_price', 'not_null', id FROM receipt_lines WHERE unit_price IS NULL
  UNION ALL SELECT 'receipt_lines', 'total_price', 'not_null', id FROM receipt_lines WHERE total_price IS NULL
  UNION ALL SELECT 'refunds', 'original_sale_id', 'not_null', id FROM refunds WHERE original_sale_id IS NULL
  UNION ALL SELECT 'refunds', 'branch_id', 'not_null', id FROM refunds WHERE branch_id IS NULL
  UNION ALL SELECT 'refunds', 'processed_by', 'not_null', id FROM refunds WHERE processed_by IS NULL
  UNION ALL SELECT 'refunds', 'refund_amount', 'not_null', id FROM refunds WHERE refund_amount IS NULL
  UNION ALL SELECT 'refund_lines', 'return_id', 'not_null', id FROM refund_lines WHERE return_id IS NULL
  UNION ALL SELECT 'refund_lines', 'sale_item_id', 'not_null', id FROM refund_lines WHERE sale_item_id IS NULL
  UNION ALL SELECT 'refund_lines', 'quantity', 'not_null', id FROM refund_lines WHERE quantity IS NULL
  UNION ALL SELECT 'refund_lines', 'unit_price', 'not_null', id FROM refund_lines WHERE unit_price IS NULL
  UNION ALL SELECT 'discounts', 'type', 'check', id FROM discounts WHERE type NOT IN ('percentage', 'fixed')
  UNION ALL SELECT 'refund_lines', 'quantity', 'check', id FROM refund_lines WHERE quantity <= 0
  UNION ALL SELECT 'branches', 'branch_name', 'length', id FROM branches WHERE length(branch_name) > 100
  UNION ALL SELECT 'staff', 'full_name', 'length', id FROM staff WHERE length(full_name) > 100
  UNION ALL SELECT 'categories', 'name', 'length', id FROM categories WHERE length(name) > 100
  UNION ALL SELECT 'discounts', 'name', 'length', id FROM discounts WHERE length(name) > 100
  UNION ALL SELECT 'branches', 'phone', 'length', id FROM branches WHERE length(phone) > 20
  UNION ALL SELECT 'branches', 'receipt_prefix', 'length', id FROM branches WHERE length(receipt_prefix) > 20
  UNION ALL SELECT 'product_variants', 'size', 'length', id FROM product_variants WHERE length(size) > 20
  UNION ALL SELECT 'discounts', 'type', 'length', id FROM discounts WHERE length(type) > 20
  UNION ALL SELECT 'receipts', 'payment_method', 'length', id FROM receipts WHERE length(payment_method) > 20
  UNION ALL SELECT 'refunds', 'refund_method', 'length', id FROM refunds WHERE length(refund_method) > 20
  UNION ALL SELECT 'staff', 'username', 'length', id FROM staff WHERE length(username) > 50
  UNION ALL SELECT 'product_variants', 'color', 'length', id FROM product_variants WHERE length(color) > 50
  UNION ALL SELECT 'products', 'name', 'length', id FROM products WHERE length(name) > 200
  UNION ALL SELECT 'product_variants', 'sku', 'length', id FROM product_variants WHERE length(sku) > 100
  UNION ALL SELECT 'product_variants', 'barcode', 'length', id FROM product_variants WHERE length(barcode) > 100
  UNION ALL SELECT 'refunds', 'reason', 'length', id FROM refunds WHERE length(reason) > 255
  UNION ALL SELECT 'refunds', 'return_number', 'length', id FROM refunds WHERE length(return_number) > 50)
