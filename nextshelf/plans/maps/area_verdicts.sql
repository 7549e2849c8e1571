-- Every account tested against every edge of every outline.
-- Uses: located_accounts
WITH corners AS (
    SELECT area_id, unnest(boundary) AS a, unnest(boundary[2:] || boundary[:1]) AS b
    FROM areas
    WHERE len(boundary) >= 3 AND list_count([c.lat + c.lon FOR c IN boundary]) = len(boundary)
),
tests AS (
    SELECT customer_id, e.area_id,
           (b.lon - a.lon)::DECIMAL(19, 6) * (lat - a.lat)
               - (b.lat - a.lat)::DECIMAL(19, 6) * (lon - a.lon) AS side,
           side = 0 AND lon BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon) AS on_edge,
           (a.lat > lat) <> (b.lat > lat) AND (side > 0) = (b.lat > a.lat) AS crossed
    FROM located_accounts JOIN corners e ON lat BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)
),
inside AS (
    SELECT customer_id, area_id FROM tests GROUP BY ALL HAVING bool_or(on_edge) OR count_if(crossed) % 2 = 1
),
found AS (SELECT customer_id, min(area_id) AS found_area_id FROM inside GROUP BY ALL)
SELECT customer_id, area_id AS filed_area_id, found_area_id,
       CASE WHEN customer_id NOT IN (SELECT customer_id FROM located_accounts) THEN 'unlocated'
            WHEN found_area_id IS NULL THEN 'outside'
            WHEN area_id IS NULL THEN 'filled'
            WHEN area_id = found_area_id THEN 'confirmed'
            ELSE 'conflict' END AS verdict
FROM accounts
LEFT JOIN found USING (customer_id)
