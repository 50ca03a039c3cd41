WITH $loaded, $visits
SELECT state_code, CASE WHEN zip_code SIMILAR TO '[0-9]{5}(-[0-9]{4})?' THEN zip_code[:5] ELSE 'unknown' END AS zip5,
    count(DISTINCT patient_id) AS patient_count, count(*) AS appt_count,
    count(*) FILTER (outcome = 'noshow') AS no_show_count, no_show_count / appt_count AS no_show_rate,
    sum(wait_days) / count(*) AS avg_wait_days
FROM detail_visits
GROUP BY state_code, zip5
