WITH $loaded, $visits
SELECT appointment_id, appointment_date, start_time, status, day_name, hour_bucket, outcome = 'noshow' AS is_no_show
FROM detail_visits
