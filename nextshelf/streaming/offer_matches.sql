-- Each offer with the first order of its product by its customer within fourteen days.
WITH ordered AS (FROM order_headers JOIN order_lines USING (order_id))
SELECT f.offer_id, f.customer_id, f.product_id, f.offered_ts, o.order_id, o.order_ts
FROM offers f
LEFT JOIN ordered o
    ON o.customer_id = f.customer_id AND o.product_id = f.product_id
    AND o.order_ts >= f.offered_ts AND o.order_ts < f.offered_ts + INTERVAL 14 DAYS
QUALIFY row_number() OVER (PARTITION BY f.offer_id ORDER BY o.order_ts, o.order_id) = 1
