-- Each product's reach in every area against its national reach.
-- Uses: staging
WITH sizes AS (SELECT area_id, count(DISTINCT customer_id) AS purchasers FROM staging GROUP BY ALL),
nationwide AS (
    SELECT product_id, count(*) AS national_buyers, (SELECT sum(purchasers) FROM sizes) AS everyone
    FROM staging GROUP BY product_id
),
sold AS (SELECT area_id, product_id, count(*) AS area_buyers FROM staging GROUP BY ALL)
SELECT area_id, product_id, coalesce(area_buyers, 0) AS buyers, buyers / purchasers AS penetration,
       national_buyers / everyone AS national_penetration,
       penetration / national_penetration AS penetration_index,
       greatest(purchasers * national_buyers // everyone - buyers, 0)::BIGINT AS missing_buyers
FROM (FROM sizes, nationwide)
LEFT JOIN sold USING (area_id, product_id)
