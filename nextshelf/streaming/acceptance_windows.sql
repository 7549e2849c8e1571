-- Each distinct offer counted in the four windows of 28 days, from Mondays, that hold it.
WITH windows AS (
    SELECT area_id, accepted, date_trunc('week', offered_ts)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM (SELECT DISTINCT * FROM offers) JOIN accounts USING (customer_id)
    WHERE area_id IS NOT NULL
)
SELECT area_id, window_start, count(*) AS offer_count, count(accepted) AS answered,
       count(*) FILTER (accepted) AS accepted_count, accepted_count / nullif(answered, 0) AS acceptance_rate
FROM windows
GROUP BY area_id, window_start
