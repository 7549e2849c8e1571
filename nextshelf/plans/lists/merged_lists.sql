-- The reps' usable picks, followed by the computed suggestions.
-- Uses: staging, suggestions
WITH picks AS (
    SELECT customer_id, product_id, min(priority) AS place, 'rep' AS origin
    FROM rep_picks
    JOIN accounts USING (customer_id)
    JOIN products USING (product_id)
    ANTI JOIN staging USING (customer_id, product_id)
    WHERE area_id IS NOT NULL
    GROUP BY ALL
),
entries AS (
    FROM picks
    UNION ALL
    SELECT customer_id, product_id, suggest_rank, 'computed'
    FROM suggestions ANTI JOIN picks USING (customer_id, product_id)
)
SELECT customer_id,
       row_number()
           OVER (PARTITION BY customer_id ORDER BY origin <> 'rep', place NULLS LAST, product_id)::INT
           AS suggest_rank,
       product_id, origin
FROM entries
QUALIFY suggest_rank <= 10
