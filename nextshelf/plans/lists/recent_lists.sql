-- Lists by points that halve for every sixty days since a buyer's latest purchase.
-- Uses: purchases
WITH ages AS (
    SELECT customer_id, area_id, product_id, DATE '2025-01-01' - max(order_ts)::DATE AS age
    FROM purchases WHERE order_ts < TIMESTAMP '2025-01-01'
    GROUP BY ALL
),
offered AS (
    SELECT area_id, product_id, sum(4096 >> least(age // 60, 13))::BIGINT AS points FROM ages GROUP BY ALL
)
SELECT customer_id, area_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY points DESC, product_id)::INT AS suggest_rank,
       product_id, points
FROM accounts
JOIN offered USING (area_id)
ANTI JOIN ages USING (customer_id, product_id)
WHERE points > 0
QUALIFY suggest_rank <= 10
