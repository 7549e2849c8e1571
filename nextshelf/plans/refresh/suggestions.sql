-- Each account's ten most popular candidates.
-- Uses: candidates
SELECT customer_id, area_id, product_id, buyers, score,
       row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, area_revenue DESC, product_id)::INT
           AS suggest_rank
FROM candidates
QUALIFY suggest_rank <= 10
