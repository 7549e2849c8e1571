-- Per area: whom the suggestions reach, and how many products two lists share on average.
-- Uses: staging, suggestions
WITH per_account AS (
    SELECT a.area_id,
           (SELECT count(*) FROM staging s WHERE s.customer_id = a.customer_id) AS bought,
           (SELECT count(*) FROM suggestions s WHERE s.customer_id = a.customer_id) AS listed
    FROM accounts a
    WHERE a.area_id IS NOT NULL
),
reach AS (
    SELECT area_id, count(*) AS customers, count(*) FILTER (bought = 0) AS cold_customers,
           count(*) FILTER (listed = 10) AS full_lists, count(*) FILTER (listed = 0) AS empty_lists
    FROM per_account
    GROUP BY ALL
),
in_common AS (
    SELECT area_id, count(*) AS shared
    FROM suggestions a JOIN suggestions b USING (area_id, product_id)
    WHERE a.customer_id <> b.customer_id
    GROUP BY ALL
)
SELECT r.*,
       (SELECT count(DISTINCT product_id) FROM staging s WHERE s.area_id = r.area_id) AS sold_products,
       (SELECT count(DISTINCT product_id) FROM suggestions s WHERE s.area_id = r.area_id)
           AS suggested_products,
       (SELECT count(DISTINCT product_id) FROM suggestions s WHERE s.area_id = r.area_id)
           / (SELECT nullif(count(DISTINCT product_id), 0) FROM staging s WHERE s.area_id = r.area_id)
           AS coverage,
       coalesce(shared, 0) / nullif((customers - empty_lists) * (customers - empty_lists - 1), 0)
           AS mean_overlap
FROM reach r
LEFT JOIN in_common USING (area_id)
