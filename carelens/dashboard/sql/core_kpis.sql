WITH $loaded, $visits
SELECT count(*) AS appt_count,
    count_if(outcome = 'noshow') / nullif(count(*), 0) AS no_show_rate,
    count_if(outcome = 'canceled') / nullif(count(*), 0) AS cancel_rate,
    count_if(outcome = 'completed') / nullif(count(*), 0) AS utilization_rate,
    sum(wait_days) / count(*) AS avg_wait_days
FROM detail_visits
