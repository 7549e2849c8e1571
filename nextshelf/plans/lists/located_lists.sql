-- The suggestions once missing areas are filled in from the outlines.
-- Uses: area_verdicts
WITH repaired AS (SELECT customer_id, coalesce(filed_area_id, found_area_id) AS area_id FROM area_verdicts),
lists AS (WITH accounts AS (FROM repaired) FROM {suggestions})
SELECT customer_id, area_id, verdict, suggest_rank, product_id, buyers
FROM lists JOIN area_verdicts USING (customer_id)
