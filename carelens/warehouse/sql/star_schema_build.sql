WITH $loaded, $visits
SELECT appointment_id, clinic_id, provider_id, appt_type_id, patient_id, mrn,
    strftime(appointment_date, '%Y%m%d')::INTEGER AS date_key,
    strftime(booked_date, '%Y%m%d')::INTEGER AS booked_date_key,
    wait_days, CASE WHEN date_inside THEN day_name END AS day_name
FROM known_visits
