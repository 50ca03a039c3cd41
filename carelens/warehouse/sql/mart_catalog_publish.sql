WITH $appointments_delivered, $visits, $facts,
days AS (
    SELECT strftime(day, '%Y%m%d')::BIGINT AS id
    FROM generate_series(DATE '2024-08-24', DATE '2026-03-26', INTERVAL 1 DAY) AS calendar(day)
),
listed AS (
    SELECT 'date_key' AS key_column, id FROM days
    UNION ALL SELECT 'booked_date_key', id FROM days
    UNION ALL SELECT 'clinic_key', clinic_id FROM clinics
    UNION ALL SELECT 'provider_key', provider_id FROM providers
    UNION ALL SELECT 'appt_type_key', appt_type_id FROM appointment_types
    UNION ALL SELECT 'patient_key', patient_id FROM latest_patients
),
matched AS (
    SELECT * FROM facts UNPIVOT (id FOR key_column IN (
        date_key, booked_date_key, clinic_id AS clinic_key, provider_id AS provider_key,
        appt_type_id AS appt_type_key, patient_id AS patient_key
    ))
    JOIN listed USING (key_column, id)
)
SELECT key_column, table_name,
    (SELECT count(*) FROM listed WHERE key_column = keys.key_column) AS dimension_rows,
    count(DISTINCT id) AS used_rows, count(id) AS matched_facts,
    (SELECT count(*) FROM facts) - count(id) AS unmatched_facts, count(*) FILTER (is_no_show) AS no_show_count
FROM (
    VALUES ('date_key', 'DimDate'), ('booked_date_key', 'DimDate'), ('clinic_key', 'DimClinic'),
        ('provider_key', 'DimProvider'), ('appt_type_key', 'DimApptType'), ('patient_key', 'DimPatient')
) AS keys(key_column, table_name)
LEFT JOIN matched USING (key_column)
GROUP BY key_column, table_name
