-- The current row of each appointment and patient in the loaded tables.
latest_appointments AS (
    SELECT * FROM appointments
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY created_at DESC) = 1
),
latest_patients AS (
    SELECT * FROM patients
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY created_at DESC) = 1
)
