-- Acceptance by the answer to the same pitch before, and by the days since then.
WITH pitches AS (
    SELECT accepted, lag(accepted) OVER same_pitch AS accepted_before,
           offered_ts::DATE - lag(offered_ts::DATE) OVER same_pitch AS waited
    FROM (SELECT DISTINCT * FROM offers)
    WINDOW same_pitch AS (PARTITION BY customer_id, product_id ORDER BY offered_ts, offer_id)
)
SELECT CASE WHEN waited IS NULL THEN 'never_offered'
            WHEN accepted_before IS NULL THEN 'unanswered'
            WHEN accepted_before THEN 'accepted'
            ELSE 'declined' END AS last_answer,
       list_max([band FOR band IN [0, 7, 30, 90, 180] IF band <= waited]) AS min_wait_days,
       count(*) AS offer_count, count(accepted) AS answered, avg(accepted::INT) AS acceptance_rate
FROM pitches
GROUP BY ALL
