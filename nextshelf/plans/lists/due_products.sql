-- The regularly bought products whose usual gap has passed by 2025-01-01.
-- Uses: purchases
WITH order_days AS (
    SELECT DISTINCT customer_id, product_id, order_ts::DATE AS day
    FROM purchases WHERE quantity > 0 AND order_ts < TIMESTAMP '2025-01-01'
),
gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY customer_id, product_id ORDER BY day) AS gap FROM order_days
),
habits AS (
    SELECT customer_id, product_id, count(*) AS order_days, median(gap)::DOUBLE AS usual_gap,
           (DATE '2025-01-01' - max(day))::INT AS days_since
    FROM gaps GROUP BY ALL
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY order_days DESC, product_id)::INT AS suggest_rank,
       product_id, order_days, usual_gap, days_since
FROM habits
WHERE order_days >= 3 AND days_since BETWEEN usual_gap AND 3 * usual_gap
QUALIFY suggest_rank <= 10
