-- Lists by summed similarity to the products that an account bought.
-- Uses: staging
WITH bought AS (
    SELECT customer_id, product_id, count(*) OVER (PARTITION BY product_id) AS buyers FROM staging
),
pairs AS (
    SELECT a.product_id AS own_id, b.product_id,
           1000000 * count(*) // (a.buyers + b.buyers - count(*)) AS similarity
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
    HAVING count(*) >= 2
),
kept AS (
    FROM pairs QUALIFY row_number() OVER (PARTITION BY own_id ORDER BY similarity DESC, product_id) <= 20
),
offered AS (
    SELECT customer_id, k.product_id, sum(similarity)::BIGINT AS points,
           first(own_id ORDER BY similarity DESC, own_id) AS because_of
    FROM staging s JOIN kept k ON k.own_id = s.product_id
    GROUP BY ALL
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY points DESC, product_id)::INT AS suggest_rank,
       product_id, points, because_of
FROM offered
ANTI JOIN staging USING (customer_id, product_id)
QUALIFY suggest_rank <= 10
