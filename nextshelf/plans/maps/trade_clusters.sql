-- Density clusters of accounts that have five accounts within 500 metres.
-- Uses: located_accounts, account_distances
WITH RECURSIVE near AS (FROM account_distances WHERE metres <= 500),
cores AS (SELECT customer_id FROM near GROUP BY ALL HAVING count(*) >= 5),
reach AS (
    SELECT customer_id AS core_id, customer_id FROM cores
    UNION
    SELECT core_id, other_id FROM reach JOIN cores USING (customer_id) JOIN near USING (customer_id)
),
clusters AS (SELECT customer_id, min(core_id) AS cluster_id FROM reach GROUP BY ALL)
SELECT customer_id,
       CASE WHEN customer_id IN (FROM cores) THEN 'core'
            WHEN cluster_id IS NULL THEN 'noise' ELSE 'border' END
           AS kind,
       cluster_id
FROM located_accounts
LEFT JOIN clusters USING (customer_id)
