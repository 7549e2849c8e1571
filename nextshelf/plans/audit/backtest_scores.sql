-- The suggestions made on 2024-10-01 against what accounts first bought from then on.
-- Uses: orders_before_october, purchases
WITH earlier AS (WITH order_headers AS (FROM orders_before_october) FROM {suggestions}),
targets AS (
    SELECT area_id, customer_id, product_id FROM purchases
    GROUP BY ALL HAVING min(order_ts) >= TIMESTAMP '2024-10-01'
),
per_account AS (
    SELECT area_id, count(*) AS targets, count(suggest_rank) AS hits,
           coalesce(sum(1 / log2(suggest_rank + 1)), 0) AS gain
    FROM targets LEFT JOIN earlier USING (area_id, customer_id, product_id)
    GROUP BY area_id, customer_id
),
best AS (SELECT place, sum(1 / log2(place + 1)) OVER (ORDER BY place) AS best_gain FROM range(1, 11) t(place))
SELECT area_id, count(*) AS customers, sum(a.hits)::BIGINT AS hits, avg((a.hits > 0)::INT) AS hit_rate,
       avg(a.hits / 10) AS precision_at_10, avg(a.hits / targets) AS recall_at_10,
       avg(gain / best_gain) AS ndcg_at_10
FROM per_account a
JOIN best ON place = least(targets, 10)
GROUP BY area_id
