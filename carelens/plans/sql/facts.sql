-- The fact table under source ids.
facts AS (
    SELECT appointment_id, strftime(appointment_date, '%Y%m%d')::INTEGER AS date_key,
        clinic_id, provider_id, appt_type_id, patient_id,
        strftime(booked_date, '%Y%m%d')::INTEGER AS booked_date_key, start_time, duration_mins, status, wait_days,
        outcome = 'completed' AS is_completed, outcome = 'noshow' AS is_no_show,
        outcome = 'canceled' AS is_canceled, outcome = 'rescheduled' AS is_rescheduled
    FROM known_visits
)
