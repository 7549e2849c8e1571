-- Lists filled from the segment, then the area, then the country.
-- Uses: staging
WITH members AS (
    SELECT customer_id, area_id,
           translate(trim(segment, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS segment
    FROM accounts WHERE area_id IS NOT NULL
),
peers AS (
    SELECT customer_id, 1 AS level, area_id || '/' || segment AS peer_group FROM members WHERE segment <> ''
    UNION ALL SELECT customer_id, 2, area_id::VARCHAR FROM members
    UNION ALL SELECT customer_id, 3, '' FROM members
),
usable AS (
    SELECT level, peer_group FROM peers SEMI JOIN staging USING (customer_id)
    GROUP BY ALL HAVING min(level) > 1 OR count(*) >= 5
),
offered AS (
    SELECT level, peer_group, product_id, count(*) AS buyers
    FROM peers JOIN usable USING (level, peer_group) JOIN staging USING (customer_id)
    GROUP BY ALL
),
nearest AS (
    SELECT customer_id, product_id, min(level) AS level, arg_min(buyers, level) AS buyers
    FROM peers JOIN offered USING (level, peer_group) ANTI JOIN staging USING (customer_id, product_id)
    GROUP BY ALL
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY level, buyers DESC, product_id)::INT
           AS suggest_rank,
       product_id, ['segment', 'area', 'national'][level] AS peer_level, buyers
FROM nearest
QUALIFY suggest_rank <= 10
