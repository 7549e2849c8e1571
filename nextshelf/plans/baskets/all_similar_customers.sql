-- Every pair of accounts with ten or more products each that shares 60% of the products of either.
-- Uses: staging
WITH ranges AS (
    SELECT customer_id, product_id, count(*) OVER (PARTITION BY customer_id) AS size FROM staging
    QUALIFY size >= 10
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, count(*) AS shared_products,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM ranges a
JOIN ranges b ON a.product_id = b.product_id AND a.customer_id < b.customer_id
GROUP BY a.customer_id, b.customer_id, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
