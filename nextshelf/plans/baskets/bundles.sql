-- The sets of products in at least five baskets and a thousandth of all, grown in order of their ids.
-- Uses: order_baskets
WITH RECURSIVE total AS (SELECT count(DISTINCT order_id) AS baskets FROM order_baskets),
held AS (
    SELECT DISTINCT order_id, []::BIGINT[] AS items FROM order_baskets
    UNION ALL
    SELECT order_id, list_append(items, product_id)
    FROM held JOIN order_baskets USING (order_id)
    WHERE len(items) = 0 OR product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, product_id) >= (SELECT greatest(5, baskets / 1000) FROM total)
)
SELECT array_to_string(items, ',') AS bundle, len(items)::INT AS bundle_size, count(*) AS baskets,
       count(*) / (SELECT baskets FROM total) AS support
FROM held
WHERE len(items) >= 2
GROUP BY items
