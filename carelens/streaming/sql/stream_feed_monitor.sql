SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS row_count,
    count(*) FILTER (
        patient_id NOT IN (SELECT patient_id FROM patients)
        OR provider_id NOT IN (SELECT provider_id FROM providers)
        OR clinic_id NOT IN (SELECT clinic_id FROM clinics)
        OR appt_type_id NOT IN (SELECT appt_type_id FROM appointment_types)
    ) AS unknown_id_count,
    count(*) FILTER (lower(rtrim(status, ' ')) NOT IN ('completed', 'noshow', 'canceled', 'rescheduled'))
        AS other_status_count,
    count(*) FILTER (booked_date > appointment_date) AS booked_after_count
FROM appointments
GROUP BY hour_start
