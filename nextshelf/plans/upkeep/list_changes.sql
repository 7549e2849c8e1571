-- The places in the lists that change once the account updates are applied.
-- Uses: current_accounts, suggestions
WITH moved AS (WITH accounts AS (FROM current_accounts) FROM {suggestions})
SELECT customer_id, suggest_rank,
       CASE WHEN o.product_id IS NULL THEN 'insert'
            WHEN n.product_id IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       o.product_id AS old_product_id, n.product_id AS new_product_id
FROM suggestions o
FULL JOIN moved n USING (customer_id, suggest_rank)
WHERE o.product_id IS DISTINCT FROM n.product_id
