WITH $loaded, $visits
SELECT day_name, hour_bucket, count(*) AS appt_count, count(*) FILTER (outcome = 'noshow') AS no_show_count,
    no_show_count / appt_count AS no_show_rate,
    ((200 * no_show_count + appt_count) // (2 * appt_count))::VARCHAR || '%' AS rate_label
FROM detail_visits
GROUP BY day_name, hour_bucket
