-- Each area's ten best sellers, by the area that the customer was in when ordering.
WITH placed AS (
    SELECT h.order_id, h.customer_id,
           CASE WHEN u.change_id IS NULL THEN a.area_id WHEN NOT u.is_deleted THEN u.area_id END AS area_id
    FROM order_headers h
    LEFT JOIN accounts a ON a.customer_id = h.customer_id
    LEFT JOIN account_updates u ON u.customer_id = h.customer_id AND u.changed_ts <= h.order_ts
    WHERE h.order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY h.order_id ORDER BY u.changed_ts DESC, u.change_id DESC) = 1
),
sold AS (
    SELECT area_id, product_id, sum(coalesce(price * (1 - discount), 0))::DECIMAL(28, 4) AS revenue,
           count(DISTINCT customer_id) AS buyers
    FROM order_lines JOIN placed USING (order_id) JOIN products USING (product_id)
    WHERE area_id IS NOT NULL
    GROUP BY ALL
)
SELECT area_id,
       row_number() OVER (PARTITION BY area_id ORDER BY revenue DESC, product_id)::INT AS product_rank,
       product_id, revenue, buyers
FROM sold
QUALIFY product_rank <= 10
