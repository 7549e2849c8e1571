-- Each area's ten best sellers per week, of the lines loaded within 336 hours of their order.
-- Uses: purchases
WITH sold AS (
    SELECT area_id, date_trunc('week', order_ts)::DATE AS week_start, product_id,
           sum(revenue)::DECIMAL(28, 4) AS revenue, count(*) AS line_count
    FROM purchases WHERE loaded_ts <= order_ts + INTERVAL 336 HOURS
    GROUP BY ALL
)
SELECT area_id, week_start,
       row_number() OVER (PARTITION BY area_id, week_start ORDER BY revenue DESC, product_id)::INT
           AS product_rank,
       product_id, revenue, line_count
FROM sold
QUALIFY product_rank <= 10
