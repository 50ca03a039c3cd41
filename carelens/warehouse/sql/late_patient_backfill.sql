WITH $loaded,
arrivals AS (
    SELECT patient_id, min(created_at) AS patient_recorded_at, arg_max(mrn, created_at) AS mrn
    FROM patient_updates
    GROUP BY ALL
)
SELECT appointment_id, patient_id, appointment_date, patient_recorded_at IS NOT NULL AS released,
    patient_recorded_at, mrn
FROM latest_appointments
SEMI JOIN providers USING (provider_id)
SEMI JOIN clinics USING (clinic_id)
SEMI JOIN appointment_types USING (appt_type_id)
ANTI JOIN patients USING (patient_id)
LEFT JOIN arrivals USING (patient_id)
