-- Two candidate runs in turn against the live one; a candidate may drop a fifth of the live pairs.
-- Uses: suggestions
WITH recent_orders AS (FROM order_headers WHERE order_ts >= '2024-07-01'),
paid_lines AS (FROM order_lines WHERE price > 0),
recent AS (WITH order_headers AS (FROM recent_orders) FROM {suggestions}),
paid AS (WITH order_lines AS (FROM paid_lines) FROM {suggestions}),
first_counts AS (
    SELECT area_id, count(o.score + n.score) AS kept, count(o.score) - kept AS dropped, count(n.score) - kept AS added
    FROM suggestions o FULL JOIN recent n USING (area_id, customer_id, product_id) GROUP BY area_id
),
first_gate AS (
    SELECT 'recent' AS candidate, *,
           sum(kept + added) OVER () > 0 AND 4 * sum(dropped) OVER () <= sum(kept) OVER () AS switched
    FROM first_counts
),
live AS (
    FROM recent WHERE EXISTS (FROM first_gate WHERE switched)
    UNION ALL
    FROM suggestions WHERE NOT EXISTS (FROM first_gate WHERE switched)
),
second_counts AS (
    SELECT area_id, count(o.score + n.score) AS kept, count(o.score) - kept AS dropped, count(n.score) - kept AS added
    FROM live o FULL JOIN paid n USING (area_id, customer_id, product_id) GROUP BY area_id
),
second_gate AS (
    SELECT 'paid' AS candidate, *,
           sum(kept + added) OVER () > 0 AND 4 * sum(dropped) OVER () <= sum(kept) OVER () AS switched
    FROM second_counts
)
SELECT *, kept + if(switched, added, dropped) AS live_suggestions
FROM (FROM first_gate UNION ALL FROM second_gate)
