-- The top ten that readers see after each step of the rollback rehearsal.
-- Uses: orders_before_october, top_ten_suggested
WITH earlier AS (WITH order_headers AS (FROM orders_before_october) FROM {top_ten_suggested}),
runs AS (SELECT 'old' AS run_id, * FROM earlier UNION ALL SELECT 'new', * FROM top_ten_suggested)
SELECT step_no, run_id, area_id, product_rank, product_id, suggested_customers
FROM (VALUES (1, 'old'), (2, 'new'), (3, 'new'), (4, 'old')) steps(step_no, run_id)
JOIN runs USING (run_id)
