-- Each area's ten best sellers per month, with last month's rank and the length of the stay.
-- Uses: purchases
WITH sold AS (
    SELECT area_id, date_trunc('month', order_ts)::DATE AS order_month, product_id,
           12 * year(order_ts) + month(order_ts) AS month_no, sum(revenue)::DECIMAL(28, 4) AS revenue
    FROM purchases WHERE order_ts IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY area_id, month_no ORDER BY revenue DESC, product_id)::INT AS place
    FROM sold
),
top_ten AS (
    SELECT *, month_no - row_number() OVER (PARTITION BY area_id, product_id ORDER BY month_no) AS stay
    FROM ranked WHERE place <= 10
)
SELECT t.area_id, t.order_month, t.place AS product_rank, t.product_id, t.revenue, p.place AS previous_rank,
       row_number() OVER (PARTITION BY t.area_id, t.product_id, stay ORDER BY t.month_no)::INT
           AS streak_months
FROM top_ten t
LEFT JOIN ranked p ON p.area_id = t.area_id AND p.product_id = t.product_id AND p.month_no = t.month_no - 1
