-- The categories that a quarter of an area's purchasing accounts buy, for each account that does not.
-- Uses: purchases
WITH purchasers AS (SELECT DISTINCT customer_id, area_id FROM purchases),
sizes AS (SELECT area_id, count(*) AS size FROM purchasers GROUP BY ALL),
categories AS (
    SELECT area_id, category, count(DISTINCT customer_id) AS buyers, sum(revenue)::DOUBLE AS revenue
    FROM purchases WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, area_id, category, buyers, buyers / size AS penetration,
       revenue / buyers AS revenue_per_buyer
FROM purchasers
JOIN sizes USING (area_id)
JOIN categories USING (area_id)
ANTI JOIN purchases USING (customer_id, category)
WHERE 4 * buyers >= size
