-- What each customer bought, under the end of each product's chain of successors.
-- Uses: purchases
WITH RECURSIVE links AS (
    SELECT product_id AS reached, successor_id FROM products
    WHERE successor_id IN (SELECT product_id FROM products)
),
reach AS (
    SELECT product_id, product_id AS reached FROM products
    UNION
    SELECT product_id, successor_id FROM reach JOIN links USING (reached)
),
ends AS (FROM reach ANTI JOIN links USING (reached))
SELECT customer_id, area_id, coalesce(reached, p.product_id) AS product_id,
       count(DISTINCT order_id) AS order_count, sum(revenue)::DECIMAL(28, 4) AS revenue,
       count(DISTINCT p.product_id) AS source_products
FROM purchases p
LEFT JOIN ends e ON e.product_id = p.product_id
GROUP BY 1, 2, 3
