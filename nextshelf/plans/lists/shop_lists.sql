-- Each account's ten most popular candidates that no account of the same shop has ordered.
-- Uses: candidates, duplicate_groups
WITH shop_ranges AS (
    SELECT master_id, product_id
    FROM order_lines JOIN order_headers USING (order_id) JOIN duplicate_groups USING (customer_id)
)
SELECT customer_id, master_id, area_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, area_revenue DESC, product_id)::INT
           AS suggest_rank,
       product_id, buyers
FROM candidates
JOIN duplicate_groups USING (customer_id)
ANTI JOIN shop_ranges USING (master_id, product_id)
QUALIFY suggest_rank <= 10
