-- The top ten from all orders against that from the orders of 2024, if those give any suggestion.
-- Uses: top_ten_suggested
WITH orders_of_2024 AS (SELECT * FROM order_headers WHERE year(order_ts) = 2024),
adjusted AS (WITH order_headers AS (FROM orders_of_2024) FROM {top_ten_suggested}),
shown AS (
    FROM adjusted
    UNION ALL
    FROM top_ten_suggested WHERE NOT EXISTS (FROM adjusted)
)
SELECT area_id, product_id, o.product_rank AS old_rank, n.product_rank AS new_rank,
       o.suggested_customers AS old_customers, n.suggested_customers AS new_customers
FROM top_ten_suggested o
FULL JOIN shown n USING (area_id, product_id)
