-- The accounts that each account reaches through equal phones and tax numbers.
WITH RECURSIVE numbers AS (
    SELECT customer_id, 'phone' AS kind, regexp_replace(phone, '[^0-9]', '', 'g') AS number
    FROM accounts WHERE regexp_matches(phone, '[1-9]')
    UNION ALL
    SELECT customer_id, 'tax',
           translate(trim(tax_no, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM accounts WHERE trim(tax_no, ' ') <> ''
),
reach AS (
    SELECT customer_id, customer_id AS reached FROM accounts
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reach r JOIN numbers a ON a.customer_id = r.reached JOIN numbers b USING (kind, number)
)
SELECT customer_id, min(reached) AS master_id, count(*) AS group_size FROM reach GROUP BY ALL
