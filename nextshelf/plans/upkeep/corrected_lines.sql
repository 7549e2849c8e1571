-- The order lines after each line's latest correction.
WITH winners AS (
    FROM line_corrections
    QUALIFY row_number()
        OVER (PARTITION BY order_id, line_no ORDER BY corrected_ts DESC, correction_id DESC) = 1
)
SELECT order_id, line_no, product_id, quantity, price, discount, false AS corrected
FROM order_lines ANTI JOIN winners USING (order_id, line_no)
UNION ALL
SELECT order_id, line_no, product_id, quantity, price, discount, true FROM winners WHERE NOT is_deleted
