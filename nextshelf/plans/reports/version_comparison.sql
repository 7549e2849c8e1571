-- Acceptance under the old and the new logic, per area and overall, of customers who saw only one.
WITH rates AS (
    SELECT area_id, min(logic_version) AS version, avg(accepted::INT) AS rate
    FROM (SELECT DISTINCT * FROM offers) JOIN accounts USING (customer_id)
    WHERE area_id IS NOT NULL AND accepted IS NOT NULL AND logic_version IN ('old', 'new')
    GROUP BY area_id, customer_id
    HAVING count(DISTINCT logic_version) = 1
)
SELECT area_id,
       count(*) FILTER (version = 'old') AS old_customers, count(*) FILTER (version = 'new') AS new_customers,
       avg(rate) FILTER (version = 'old') AS old_rate, avg(rate) FILTER (version = 'new') AS new_rate,
       new_rate / nullif(old_rate, 0) AS lift,
       sqrt(var_samp(rate) FILTER (version = 'old') / old_customers
            + var_samp(rate) FILTER (version = 'new') / new_customers) AS standard_error
FROM rates
GROUP BY ROLLUP (area_id)
