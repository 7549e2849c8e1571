-- Every order line by load month and by what the prepare step does with it.
SELECT date_trunc('month', l.loaded_ts)::DATE AS load_month,
       CASE WHEN h.order_id IS NULL THEN 'no_order'
            WHEN a.customer_id IS NULL THEN 'no_customer'
            WHEN a.area_id IS NULL THEN 'no_area'
            WHEN p.product_id IS NULL THEN 'no_product'
            ELSE 'kept' END AS outcome,
       count(*) AS line_count, count(DISTINCT l.order_id) AS order_count,
       sum(coalesce(l.price * (1 - l.discount), 0))::DECIMAL(28, 4) AS revenue
FROM order_lines l
LEFT JOIN order_headers h ON h.order_id = l.order_id
LEFT JOIN accounts a ON a.customer_id = h.customer_id
LEFT JOIN products p ON p.product_id = l.product_id
GROUP BY ALL
