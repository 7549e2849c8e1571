-- Lists from the accounts whose parents lead to the same head.
-- Uses: staging
WITH RECURSIVE links AS (
    SELECT customer_id AS reached, parent_id
    FROM accounts WHERE parent_id IN (SELECT customer_id FROM accounts)
),
reach AS (
    SELECT customer_id, customer_id AS reached FROM accounts
    UNION
    SELECT customer_id, parent_id FROM reach JOIN links USING (reached)
),
heads AS (
    SELECT customer_id, coalesce(reached, customer_id) AS head_id
    FROM accounts LEFT JOIN (FROM reach ANTI JOIN links USING (reached)) USING (customer_id)
    WHERE area_id IS NOT NULL
),
offered AS (
    SELECT head_id, product_id, count(*) AS chain_buyers
    FROM staging JOIN heads USING (customer_id) GROUP BY ALL
)
SELECT customer_id, head_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY chain_buyers DESC, product_id)::INT
           AS suggest_rank,
       product_id, chain_buyers
FROM heads
JOIN offered USING (head_id)
ANTI JOIN staging USING (customer_id, product_id)
QUALIFY suggest_rank <= 10
