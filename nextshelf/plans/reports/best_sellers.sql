-- Each area's ten products with the highest revenue.
-- Uses: purchases
WITH sold AS (
    SELECT area_id, product_id, sum(revenue)::DECIMAL(28, 4) AS revenue,
           count(DISTINCT customer_id) AS buyers, count(DISTINCT order_id) AS order_count
    FROM purchases GROUP BY ALL
)
SELECT area_id, area_name,
       row_number() OVER (PARTITION BY area_id ORDER BY revenue DESC, product_id)::INT AS product_rank,
       product_id, product_name, revenue, buyers, order_count
FROM sold
LEFT JOIN areas USING (area_id)
LEFT JOIN products USING (product_id)
QUALIFY product_rank <= 10
