-- The order times after which a customer stayed away for over ninety days.
WITH times AS (
    SELECT DISTINCT customer_id, order_ts FROM order_headers
    WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
)
SELECT customer_id, order_ts AS last_order_ts, order_ts + INTERVAL 90 DAYS AS alert_ts,
       lead(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts) AS returned_ts
FROM times
QUALIFY coalesce(returned_ts, max(order_ts) OVER ()) > alert_ts
