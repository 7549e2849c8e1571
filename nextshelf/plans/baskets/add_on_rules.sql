-- The pairs of products that share at least five baskets.
-- Uses: order_baskets
WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM order_baskets)
SELECT a.product_id, b.product_id AS partner_id, count(*) AS together, count(*) / a.baskets AS confidence,
       count(*) / a.baskets / (b.baskets / (SELECT count(DISTINCT order_id) FROM order_baskets)) AS lift
FROM members a
JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 5
