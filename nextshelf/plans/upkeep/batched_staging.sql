-- The staging table with the batches in which both a line and its header had arrived.
-- Uses: purchases
WITH arrivals AS (SELECT *, greatest(loaded_ts, received_ts) AS complete_ts FROM purchases),
batched AS (
    SELECT *, 1 + (complete_ts >= '2024-07-01')::INT + (complete_ts >= '2024-10-01')::INT AS batch
    FROM arrivals
)
SELECT customer_id, area_id, product_id, count(DISTINCT order_id) AS order_count,
       sum(revenue)::DECIMAL(28, 4) AS revenue, min(batch) AS first_batch, max(batch) AS last_batch
FROM batched
GROUP BY ALL
