WITH $desk_lines,
raw_appointments AS (
    SELECT *, 0 AS origin, 0 AS line_id FROM appointments
    UNION ALL
    SELECT * REPLACE (CASE WHEN booked_date <= appointment_date THEN booked_date ELSE appointment_date - 7 END
        AS booked_date), 1, 0
    FROM appointment_updates
    UNION ALL
    SELECT * EXCLUDE (line_id), 2, line_id FROM accepted_lines
),
latest_appointments AS (
    SELECT * FROM raw_appointments
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY created_at DESC, origin DESC, line_id DESC) = 1
),
latest_patients AS (
    SELECT * FROM (SELECT *, 0 AS delivered FROM patients UNION ALL SELECT *, 1 FROM patient_updates)
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY created_at DESC, delivered DESC) = 1
),
$later_visits, $detail_view
SELECT * FROM detail_view
