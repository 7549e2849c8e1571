-- For each product, the ten that most accounts first bought in the order after one with it.
-- Uses: purchases
WITH items AS (
    SELECT DISTINCT customer_id, product_id,
           dense_rank() OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) AS order_no
    FROM purchases WHERE order_ts IS NOT NULL
),
first_tries AS (
    SELECT customer_id, product_id AS next_product_id, min(order_no) - 1 AS order_no FROM items GROUP BY 1, 2
),
leads AS (
    SELECT product_id, next_product_id, count(DISTINCT customer_id) AS customers
    FROM items JOIN first_tries USING (customer_id, order_no)
    GROUP BY ALL
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY customers DESC, next_product_id)::INT AS next_rank,
       next_product_id, customers
FROM leads
QUALIFY next_rank <= 10
