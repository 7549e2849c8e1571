-- The orders that a run made on 2024-10-01 knows.
SELECT * FROM order_headers WHERE order_ts < TIMESTAMP '2024-10-01'
