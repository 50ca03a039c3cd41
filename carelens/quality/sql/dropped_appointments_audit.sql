WITH $loaded, $visits
SELECT appointment_id,
    patient_id NOT IN (SELECT patient_id FROM patients) AS unknown_patient,
    provider_id NOT IN (SELECT provider_id FROM providers) AS unknown_provider,
    clinic_id NOT IN (SELECT clinic_id FROM clinics) AS unknown_clinic,
    appt_type_id NOT IN (SELECT appt_type_id FROM appointment_types) AS unknown_type,
    NOT date_inside AS date_outside,
    NOT booking_inside AS booking_outside,
    CASE
        WHEN appointment_id NOT IN (SELECT appointment_id FROM known_visits) THEN 'fact'
        WHEN appointment_id NOT IN (SELECT appointment_id FROM kpi_visits) THEN 'kpi'
        ELSE 'detail'
    END AS first_missing_from
FROM current_visits ANTI JOIN detail_visits USING (appointment_id)
