-- The ten most suggested products of every grid cell at three zoom levels.
-- Uses: suggestions, located_accounts
WITH zoomed AS (
    SELECT unnest([1, 10, 100]) AS cells_per_degree, lat, lon, product_id
    FROM suggestions JOIN located_accounts USING (customer_id)
),
counts AS (
    SELECT cells_per_degree, floor(lat * cells_per_degree)::INT AS cell_y,
           floor(lon * cells_per_degree)::INT AS cell_x, product_id, count(*) AS suggested_customers
    FROM zoomed GROUP BY ALL
)
SELECT cells_per_degree, cell_y, cell_x,
       row_number() OVER (
           PARTITION BY cells_per_degree, cell_y, cell_x ORDER BY suggested_customers DESC, product_id
       )::INT AS product_rank,
       product_id, suggested_customers
FROM counts
QUALIFY product_rank <= 10
