-- For each product on sale, the twenty biggest spenders in its category that never bought it.
-- Uses: purchases
WITH spend AS (
    SELECT category, customer_id, area_id, sum(revenue)::DECIMAL(28, 4) AS category_revenue
    FROM purchases GROUP BY ALL
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY category_revenue DESC, customer_id)::INT
           AS prospect_rank,
       customer_id, area_id, category_revenue
FROM products
JOIN spend USING (category)
ANTI JOIN purchases USING (customer_id, product_id)
WHERE retired_on IS NULL
QUALIFY prospect_rank <= 20
