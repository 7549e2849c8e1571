-- The map with each product's place in the top ten.
-- Uses: suggestion_map, top_ten_suggested
SELECT m.*, t.product_rank
FROM suggestion_map m
LEFT JOIN top_ten_suggested t USING (area_id, product_id)
