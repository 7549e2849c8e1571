-- The haversine distance of every two located accounts within about 3 km of latitude, in whole metres.
-- Uses: located_accounts
SELECT a.customer_id, b.customer_id AS other_id,
       round(2 * 6371000 * asin(least(1, sqrt(
           sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
       )))) AS metres
FROM located_accounts a
JOIN located_accounts b ON b.lat BETWEEN a.lat - 0.03 AND a.lat + 0.03
