-- One pin per located account, with its tier by revenue in its area.
-- Uses: purchases, suggestions, located_accounts
WITH customers AS (
    SELECT customer_id, a.area_id, lat, lon, count(DISTINCT order_id) AS order_count,
           coalesce(sum(revenue), 0)::DECIMAL(28, 4) AS revenue, max(order_ts) AS last_order_ts
    FROM accounts a LEFT JOIN purchases USING (customer_id)
    WHERE a.area_id IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY area_id ORDER BY revenue DESC) - 1 AS higher,
           count(*) OVER (PARTITION BY area_id) AS size
    FROM customers
),
firsts AS (SELECT customer_id, product_id AS first_suggestion FROM suggestions WHERE suggest_rank = 1)
SELECT customer_id, area_id, lat, lon, order_count, revenue, last_order_ts, first_suggestion,
       CASE WHEN 5 * higher < size THEN 'A' WHEN 2 * higher < size THEN 'B' ELSE 'C' END AS tier
FROM ranked
LEFT JOIN firsts USING (customer_id)
SEMI JOIN located_accounts USING (customer_id)
