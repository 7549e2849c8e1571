-- The lists of the twenty accounts per area whose ids have the lowest digests.
-- Uses: suggestions
WITH chosen AS (
    SELECT customer_id, count(*) OVER (PARTITION BY area_id) AS area_customers
    FROM (SELECT DISTINCT customer_id, area_id FROM suggestions)
    QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY sha256(customer_id::VARCHAR)) <= 20
)
SELECT area_id, customer_id, suggest_rank, product_id, product_name, area_customers
FROM suggestions
JOIN chosen USING (customer_id)
JOIN products USING (product_id)
