WITH $loaded, $visits, $weeks
SELECT week_number, count(*) AS appt_count, count(*) FILTER (outcome = 'noshow') AS no_show_count,
    no_show_count / appt_count AS no_show_rate,
    ((2000 * no_show_count + appt_count) // (2 * appt_count) * 0.1)::VARCHAR || '%' AS rate_label
FROM weekly_visits
GROUP BY week_number
