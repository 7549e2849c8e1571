-- Each customer's unbroken stretches in one area.
WITH settings AS (
    SELECT customer_id, changed_ts AS valid_from, if(is_deleted, NULL, area_id) AS area_id
    FROM account_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_ts ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT customer_id, NULL, area_id FROM accounts
),
moves AS (
    FROM settings
    QUALIFY area_id IS DISTINCT FROM
        lag(area_id) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id, (count(area_id) OVER history)::INT AS stretch_no, area_id, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM moves
WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
QUALIFY area_id IS NOT NULL
