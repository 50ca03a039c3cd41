WITH $loaded, $visits,
cells AS (
    SELECT clinic_id, day_name, hour_bucket, count(*) AS appt_count,
        count(*) FILTER (outcome = 'noshow') AS no_show_count, no_show_count / appt_count AS no_show_rate,
        min(isodow(appointment_date)) AS weekday, min(start_time) AS earliest
    FROM detail_visits
    GROUP BY clinic_id, day_name, hour_bucket
)
SELECT clinic_id,
    (row_number() OVER (PARTITION BY clinic_id ORDER BY no_show_rate DESC, appt_count DESC, weekday, earliest))::INTEGER
        AS rate_rank,
    day_name, hour_bucket, appt_count, no_show_count, no_show_rate
FROM cells
WHERE appt_count >= 10 AND no_show_count >= 1
QUALIFY rate_rank <= 3
