-- Each area's ten products suggested to the most accounts.
-- Uses: suggestion_map
SELECT *,
       row_number() OVER (PARTITION BY area_id ORDER BY suggested_customers DESC, score DESC, product_id)::INT
           AS product_rank
FROM suggestion_map
QUALIFY product_rank <= 10
