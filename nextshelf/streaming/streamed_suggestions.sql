-- Once the stream has caught up, the lists are those of a full refresh.
-- Uses: suggestions
SELECT customer_id, area_id, suggest_rank, product_id, buyers FROM suggestions
