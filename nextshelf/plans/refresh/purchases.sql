-- The order lines of a known product, on a known order, by an account that has a sales area.
SELECT h.customer_id, a.area_id, l.product_id, p.category, l.order_id, h.order_ts, h.received_ts,
       l.loaded_ts, l.quantity, coalesce(l.price * (1 - l.discount), 0)::DECIMAL(28, 4) AS revenue
FROM order_lines l
JOIN order_headers h USING (order_id)
JOIN products p USING (product_id)
JOIN accounts a USING (customer_id)
WHERE a.area_id IS NOT NULL
