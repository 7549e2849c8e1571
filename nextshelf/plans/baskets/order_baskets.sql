-- The distinct products of each order.
SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL
