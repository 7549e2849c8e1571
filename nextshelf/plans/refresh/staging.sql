-- What each customer bought.
-- Uses: purchases
SELECT customer_id, area_id, product_id,
       count(DISTINCT order_id) AS order_count, sum(revenue)::DECIMAL(28, 4) AS revenue
FROM purchases
GROUP BY ALL
