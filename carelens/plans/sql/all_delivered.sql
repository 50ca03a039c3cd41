-- The current rows once both deliveries are in. A delivered row wins a tie.
latest_appointments AS (
    SELECT * EXCLUDE (delivered)
    FROM (SELECT *, 0 AS delivered FROM appointments UNION ALL SELECT *, 1 FROM appointment_updates)
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY created_at DESC, delivered DESC) = 1
),
latest_patients AS (
    SELECT * EXCLUDE (delivered)
    FROM (SELECT *, 0 AS delivered FROM patients UNION ALL SELECT *, 1 FROM patient_updates)
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY created_at DESC, delivered DESC) = 1
)
