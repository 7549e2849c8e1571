-- The map and the top ten once purchases are booked under their products' current successors.
-- Uses: successor_staging, published_map
WITH popularity AS (
    SELECT area_id, product_id, count(*) AS buyers, sum(revenue) AS revenue FROM successor_staging GROUP BY ALL
),
lists AS (
    FROM accounts JOIN popularity USING (area_id) ANTI JOIN successor_staging USING (customer_id, product_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, revenue DESC, product_id) <= 10
),
totals AS (
    SELECT area_id, product_id, count(*) AS suggested_customers,
           row_number() OVER (PARTITION BY area_id ORDER BY count(*) DESC, buyers DESC, product_id)::INT AS place
    FROM lists GROUP BY area_id, product_id, buyers
)
SELECT area_id, product_id, 'successors' AS logic, suggested_customers,
       CASE WHEN place <= 10 THEN place END AS product_rank
FROM totals
UNION ALL
SELECT area_id, product_id, 'original', suggested_customers, product_rank
FROM published_map WHERE NOT EXISTS (FROM totals)
