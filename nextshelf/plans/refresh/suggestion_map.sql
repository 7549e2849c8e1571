-- The suggestions summed up by area and product, with labels.
-- Uses: suggestions
SELECT area_id, area_name, region_name, product_id, product_name,
       count(*) AS suggested_customers, min(suggest_rank) AS best_rank, score
FROM suggestions
LEFT JOIN areas USING (area_id)
LEFT JOIN products USING (product_id)
GROUP BY ALL
