-- The accounts whose coordinates are a real place.
SELECT * FROM accounts WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND (lat <> 0 OR lon <> 0)
