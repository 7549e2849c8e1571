-- Every account paired with every product of its area that it has not bought.
-- Uses: staging
WITH purchasers AS (SELECT area_id, count(DISTINCT customer_id) AS purchasers FROM staging GROUP BY ALL),
popularity AS (
    SELECT area_id, product_id, count(*) AS buyers, sum(revenue) AS area_revenue FROM staging GROUP BY ALL
)
SELECT customer_id, area_id, product_id, buyers, area_revenue, buyers / purchasers AS score
FROM accounts
JOIN popularity USING (area_id)
JOIN purchasers USING (area_id)
ANTI JOIN staging USING (customer_id, product_id)
