WITH $loaded, $visits
SELECT provider_name, specialty, count(*) AS appt_count,
    count_if(outcome = 'noshow') / count(*) AS no_show_rate,
    count_if(outcome = 'canceled') / count(*) AS cancel_rate,
    count_if(outcome = 'completed') / count(*) AS utilization_rate,
    sum(wait_days) / count(*) AS avg_wait_days
FROM detail_visits
GROUP BY ALL
