-- Each account's ten products that most accounts of its area kept, out of those that it never received.
-- Uses: purchases
WITH tried AS (
    SELECT p.customer_id, area_id, product_id, sum(revenue) AS revenue,
           coalesce(sum(quantity) FILTER (quantity > 0), 0) AS taken,
           coalesce(-sum(quantity) FILTER (quantity < 0), 0) AS returned
    FROM purchases p JOIN order_headers USING (order_id)
    WHERE lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
    GROUP BY ALL
),
kept AS (
    SELECT area_id, product_id, count(*) AS buyers, sum(revenue) AS area_revenue
    FROM tried WHERE returned = 0 OR taken > returned GROUP BY ALL
)
SELECT customer_id, area_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, area_revenue DESC, product_id)::INT
           AS suggest_rank,
       product_id, buyers
FROM accounts
JOIN kept USING (area_id)
ANTI JOIN tried USING (customer_id, product_id)
QUALIFY suggest_rank <= 10
