-- The suggested top ten with the warehouse tables in place of the usual ones.
WITH order_lines AS (
    SELECT l_orderkey AS order_id, l_partkey AS product_id, NULL AS quantity, NULL AS loaded_ts,
           TRY_CAST(l_extendedprice::VARCHAR AS DECIMAL(12, 2)) AS price,
           TRY_CAST(l_discount::VARCHAR AS DECIMAL(3, 2)) AS discount
    FROM lineitem
),
order_headers AS (
    SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_orderdate AS order_ts, NULL AS received_ts
    FROM orders
),
accounts AS (SELECT c_custkey AS customer_id, c_nationkey::BIGINT AS area_id FROM customer),
products AS (SELECT p_partkey AS product_id, p_name AS product_name, NULL AS category FROM part),
areas AS (
    SELECT n_nationkey::BIGINT AS area_id, n_name AS area_name, r_name AS region_name
    FROM nation LEFT JOIN region ON n_regionkey = r_regionkey
)
SELECT * EXCLUDE (best_rank) FROM {top_ten_suggested}
