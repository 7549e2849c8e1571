-- The suggested top ten as of each quarter start, from the orders before it.
-- Uses: purchases
WITH dates AS (
    SELECT unnest(generate_series(DATE '2023-04-01', DATE '2025-01-01', INTERVAL 3 MONTHS))::DATE AS as_of
),
known AS (FROM purchases JOIN dates ON order_ts < as_of),
popularity AS (
    SELECT as_of, area_id, product_id, count(DISTINCT customer_id) AS buyers, sum(revenue) AS area_revenue
    FROM known GROUP BY ALL
),
lists AS (
    SELECT as_of, area_id, product_id, buyers
    FROM accounts JOIN popularity USING (area_id) ANTI JOIN known USING (as_of, customer_id, product_id)
    QUALIFY row_number() OVER (
        PARTITION BY as_of, customer_id ORDER BY buyers DESC, area_revenue DESC, product_id
    ) <= 10
)
SELECT as_of, area_id,
       row_number() OVER (PARTITION BY as_of, area_id ORDER BY count(*) DESC, buyers DESC, product_id)::INT
           AS product_rank,
       product_id, count(*) AS suggested_customers
FROM lists
GROUP BY as_of, area_id, product_id, buyers
QUALIFY product_rank <= 10
