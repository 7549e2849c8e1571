-- The seven checks, on the lists typed by sales reps.
-- Uses: staging
WITH lists AS (
    SELECT count(*) AS length, list_sort(list(priority)) AS ranks FROM rep_picks GROUP BY customer_id
),
counts(check_name, violations) AS (
    SELECT 'non_empty', (count(*) = 0)::BIGINT FROM rep_picks
    UNION ALL
    SELECT 'unique_pair', count(*)
    FROM (SELECT 1 FROM rep_picks GROUP BY customer_id, product_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'not_already_bought', count(*) FROM rep_picks SEMI JOIN staging USING (customer_id, product_id)
    UNION ALL
    SELECT 'known_customer', count(*) FROM rep_picks ANTI JOIN accounts USING (customer_id)
    UNION ALL
    SELECT 'known_product', count(*) FROM rep_picks ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'score_in_range', count(*) FROM rep_picks WHERE (confidence > 0 AND confidence <= 1) IS NOT TRUE
    UNION ALL
    SELECT 'ranks_contiguous', count(*)
    FROM lists WHERE length > 10 OR ranks IS DISTINCT FROM range(1, length + 1)
)
SELECT *, violations = 0 AS passed FROM counts
