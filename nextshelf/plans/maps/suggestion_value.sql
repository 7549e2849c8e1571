-- Each area's ten suggested products with the most revenue at stake.
-- Uses: candidates, suggestions
WITH given AS (
    SELECT area_id, product_id, buyers, area_revenue, score, count(*) AS suggested_customers
    FROM candidates SEMI JOIN suggestions USING (customer_id, product_id)
    GROUP BY ALL
)
SELECT area_id, row_number() OVER by_value::INT AS product_rank,
       product_id, suggested_customers, area_revenue::DOUBLE / buyers AS revenue_per_buyer,
       suggested_customers * score * revenue_per_buyer AS revenue_at_stake
FROM given
WINDOW by_value AS (PARTITION BY area_id ORDER BY suggested_customers * area_revenue DESC, product_id)
QUALIFY product_rank <= 10
