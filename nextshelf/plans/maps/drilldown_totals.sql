-- Suggestions and distinct customers for every level of place and of product.
-- Uses: suggestions
SELECT ['area', 'region', 'all'][1 + grouping(region_name) + grouping(area_id)] AS place_level,
       ['product', 'category', 'all'][1 + grouping(category) + grouping(product_id)] AS product_level,
       region_name, area_id, category, product_id,
       count(*) AS suggestions, count(DISTINCT customer_id) AS customers
FROM suggestions
LEFT JOIN areas USING (area_id)
LEFT JOIN products USING (product_id)
GROUP BY ROLLUP (region_name, area_id), ROLLUP (category, product_id)
HAVING count(*) > 0
