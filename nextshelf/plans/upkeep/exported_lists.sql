-- The suggestions with their names, as they come back from CSV.
-- Uses: suggestions
SELECT s.area_id, customer_id, nullif(customer_name, '') AS customer_name,
       suggest_rank, product_id, nullif(product_name, '') AS product_name
FROM suggestions s
JOIN accounts USING (customer_id)
JOIN products USING (product_id)
