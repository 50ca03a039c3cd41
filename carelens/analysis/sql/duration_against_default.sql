WITH $loaded
SELECT clinic_id, appt_type_id, default_duration_mins, count(*) AS appt_count,
    count(*) FILTER (duration_mins <= 0) AS invalid_count,
    count(*) FILTER (duration_mins > 0 AND duration_mins < default_duration_mins) AS shorter_count,
    count(*) FILTER (duration_mins > 0 AND duration_mins > default_duration_mins) AS longer_count,
    sum(duration_mins::BIGINT - default_duration_mins) FILTER (duration_mins > 0) / (appt_count - invalid_count)
        AS avg_extra_mins
FROM latest_appointments JOIN appointment_types USING (appt_type_id)
GROUP BY clinic_id, appt_type_id, default_duration_mins
