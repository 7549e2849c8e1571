-- The suggestions made on 2024-10-01 against those made from all orders.
-- Uses: orders_before_october, suggestions
WITH earlier AS (WITH order_headers AS (FROM orders_before_october) FROM {suggestions})
SELECT customer_id, product_id,
       CASE WHEN o.suggest_rank IS NULL THEN 'added'
            WHEN n.suggest_rank IS NULL THEN 'removed'
            WHEN (o.suggest_rank, o.buyers, o.score) = (n.suggest_rank, n.buyers, n.score) THEN 'same'
            ELSE 'changed' END AS change_type,
       o.suggest_rank AS old_rank, n.suggest_rank AS new_rank
FROM earlier o
FULL JOIN suggestions n USING (customer_id, product_id)
