-- Lists without retired or recently declined products, and with two per category at most.
-- Uses: candidates
WITH last_answers AS (
    FROM offers WHERE accepted IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY customer_id, product_id ORDER BY offered_ts DESC, offer_id DESC) = 1
),
declined AS (FROM last_answers WHERE NOT accepted AND offered_ts >= TIMESTAMP '2024-07-01'),
varied AS (
    SELECT customer_id, product_id, category, buyers, area_revenue
    FROM candidates JOIN products USING (product_id) ANTI JOIN declined USING (customer_id, product_id)
    WHERE retired_on IS NULL OR retired_on > DATE '2025-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, category ORDER BY buyers DESC, area_revenue DESC, product_id
    ) <= 2
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, area_revenue DESC, product_id)::INT
           AS suggest_rank,
       product_id, category, buyers
FROM varied
QUALIFY suggest_rank <= 10
