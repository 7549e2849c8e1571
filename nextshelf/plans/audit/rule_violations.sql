-- The rows checked and the violations of each rule on the source tables.
-- Uses: located_accounts
WITH line_rules(rule_name, violations) AS (
    SELECT 'line_repeated', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines))
        FROM order_lines
    UNION ALL SELECT 'line_unknown_order', count(*) FROM order_lines ANTI JOIN order_headers USING (order_id)
    UNION ALL SELECT 'line_unknown_product', count(*) FROM order_lines ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'line_missing_amount', count(*) FROM order_lines WHERE price IS NULL OR discount IS NULL
    UNION ALL SELECT 'line_bad_discount', count(*) FROM order_lines WHERE discount NOT BETWEEN 0 AND 1
),
order_rules(rule_name, violations) AS (
    SELECT 'order_unknown_customer', count(*) FROM order_headers ANTI JOIN accounts USING (customer_id)
    UNION ALL SELECT 'order_missing_time', count(*) FROM order_headers WHERE order_ts IS NULL
    UNION ALL SELECT 'order_late', count(*) FROM order_headers
        WHERE received_ts > order_ts + INTERVAL 168 HOURS
    UNION ALL SELECT 'order_without_lines', count(*) FROM order_headers ANTI JOIN order_lines USING (order_id)
),
account_rules(rule_name, violations) AS (
    SELECT 'account_unknown_area', count(*) FROM accounts ANTI JOIN areas USING (area_id)
    UNION ALL SELECT 'account_unlocated', count(*) FROM accounts
        ANTI JOIN located_accounts USING (customer_id)
)
SELECT rule_name, (SELECT count(*) FROM order_lines) AS checked, violations FROM line_rules
UNION ALL SELECT rule_name, (SELECT count(*) FROM order_headers), violations FROM order_rules
UNION ALL SELECT rule_name, (SELECT count(*) FROM accounts), violations FROM account_rules
