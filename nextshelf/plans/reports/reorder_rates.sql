-- The share of first buys that are ordered again within each horizon, by whether they followed a pitch.
-- Uses: purchases
WITH firsts AS (
    SELECT area_id, customer_id, product_id, min(order_ts) AS start,
           list_sort(list(DISTINCT order_ts::DATE))[2] AS next_day
    FROM purchases WHERE quantity > 0 AND order_ts < '2025-01-01' GROUP BY ALL
),
trials AS (
    SELECT area_id, next_day IS NOT NULL AS again, coalesce(next_day, DATE '2024-12-31') - start::DATE AS lasted,
           EXISTS (
               FROM offers o WHERE o.customer_id = f.customer_id AND o.product_id = f.product_id
               AND offered_ts <= start AND start < offered_ts + INTERVAL 14 DAYS
           ) AS pitched
    FROM firsts f
),
reorders AS (SELECT area_id, pitched, lasted, count(*) FILTER (again) AS again FROM trials GROUP BY ALL),
steps AS (
    SELECT r.*, count(*) AS still_open
    FROM reorders r JOIN trials t ON t.area_id = r.area_id AND t.pitched = r.pitched AND t.lasted >= r.lasted
    GROUP BY ALL
)
SELECT area_id, pitched, horizon_days, max(still_open) AS trials,
       sum(if(lasted <= horizon_days, again, 0))::BIGINT AS reordered,
       1 - product(if(lasted <= horizon_days, 1 - again / still_open, 1)) AS reorder_rate
FROM (SELECT *, unnest([30, 90, 180, 365]) AS horizon_days FROM steps)
GROUP BY ALL
