WITH keyed AS (
    SELECT 'patients' AS table_name, patient_id AS key_value, created_at FROM patients
    UNION ALL SELECT 'appointments', appointment_id, created_at FROM appointments
    UNION ALL
    SELECT 'fact_appointment', appointment_id, appointments.created_at
    FROM appointments
    JOIN patients USING (patient_id)
    JOIN providers USING (provider_id)
    JOIN clinics USING (clinic_id)
    JOIN appointment_types USING (appt_type_id)
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT created_at) AS version_count
FROM keyed
GROUP BY ALL
HAVING row_count > 1
