-- Each area's revenue of 2023 and 2024, by why a pair of account and product changed.
-- Uses: purchases
WITH pairs AS (
    SELECT area_id, customer_id, product_id,
           sum(revenue) FILTER (year(order_ts) = 2023) AS earlier, sum(revenue) FILTER (year(order_ts) = 2024) AS later
    FROM purchases WHERE year(order_ts) IN (2023, 2024) GROUP BY ALL
),
causes AS (
    SELECT *, CASE
        WHEN customer_id NOT IN (SELECT customer_id FROM pairs WHERE earlier IS NOT NULL) THEN 'new_customer'
        WHEN customer_id NOT IN (SELECT customer_id FROM pairs WHERE later IS NOT NULL) THEN 'lost_customer'
        WHEN earlier IS NULL THEN 'added_product'
        WHEN later IS NULL THEN 'dropped_product'
        WHEN later > earlier THEN 'grown'
        WHEN later < earlier THEN 'shrunk'
        ELSE 'flat' END AS cause
    FROM pairs
)
SELECT area_id, cause, count(DISTINCT customer_id) AS customers, count(*) AS pairs,
       coalesce(sum(earlier), 0)::DECIMAL(28, 4) AS old_revenue,
       coalesce(sum(later), 0)::DECIMAL(28, 4) AS new_revenue,
       (new_revenue - old_revenue)::DECIMAL(28, 4) AS revenue_change
FROM causes
GROUP BY area_id, cause
