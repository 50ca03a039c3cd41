WITH $loaded, $visits
SELECT specialty,
    CASE
        WHEN wait_days >= 91 THEN '91+'
        WHEN wait_days >= 31 THEN '31-90'
        WHEN wait_days >= 15 THEN '15-30'
        WHEN wait_days >= 8 THEN '8-14'
        WHEN wait_days >= 1 THEN '1-7'
        WHEN wait_days = 0 THEN '0'
        ELSE 'negative'
    END AS wait_band,
    count(*) AS appt_count,
    count_if(outcome = 'noshow') / count(*) AS no_show_rate,
    count_if(outcome = 'canceled') / count(*) AS cancel_rate,
    count_if(outcome = 'completed') / count(*) AS utilization_rate
FROM detail_visits
GROUP BY ALL
