-- Offers by area and month, with the sales that followed them within fourteen days.
WITH kept AS (
    SELECT DISTINCT offer_id, customer_id, product_id, offered_ts, area_id
    FROM offers JOIN accounts USING (customer_id) WHERE area_id IS NOT NULL
),
sold AS (
    SELECT row_number() OVER () AS line, customer_id, product_id, order_ts,
           coalesce(price * (1 - discount), 0) AS revenue
    FROM order_lines JOIN order_headers USING (order_id)
),
credited AS (
    SELECT offer_id, revenue
    FROM sold JOIN kept USING (customer_id, product_id)
    WHERE offered_ts <= order_ts AND order_ts < offered_ts + INTERVAL 14 DAYS
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY offered_ts DESC, offer_id DESC) = 1
)
SELECT area_id, date_trunc('month', offered_ts)::DATE AS offer_month,
       count(DISTINCT k.offer_id) AS offer_count,
       count(DISTINCT c.offer_id) AS converted, converted / offer_count AS conversion_rate,
       coalesce(sum(c.revenue), 0)::DECIMAL(28, 4) AS revenue
FROM kept k
LEFT JOIN credited c ON c.offer_id = k.offer_id
GROUP BY 1, 2
