-- The customer master after each customer's latest update.
WITH winners AS (
    FROM account_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_ts DESC, change_id DESC) = 1
)
SELECT customer_id, customer_name, area_id, segment, change_id AS last_change_id
FROM winners WHERE NOT is_deleted
UNION ALL
SELECT customer_id, customer_name, area_id, segment, NULL FROM accounts ANTI JOIN winners USING (customer_id)
