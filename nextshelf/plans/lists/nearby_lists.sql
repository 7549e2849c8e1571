-- Lists from the twenty nearest purchasing accounts within two kilometres.
-- Uses: staging, account_distances
WITH nearest AS (
    SELECT customer_id, other_id FROM account_distances
    WHERE metres <= 2000 AND customer_id <> other_id AND other_id IN (SELECT customer_id FROM staging)
      AND customer_id IN (SELECT customer_id FROM accounts WHERE area_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY metres, other_id) <= 20
),
sizes AS (SELECT customer_id, count(*) AS neighbours FROM nearest GROUP BY ALL),
offered AS (
    SELECT n.customer_id, s.product_id, count(*) AS neighbour_buyers
    FROM nearest n JOIN staging s ON s.customer_id = n.other_id
    GROUP BY ALL
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY neighbour_buyers DESC, product_id)::INT
           AS suggest_rank,
       product_id, neighbour_buyers, neighbours
FROM offered
JOIN sizes USING (customer_id)
ANTI JOIN staging USING (customer_id, product_id)
QUALIFY suggest_rank <= 10
