WITH $loaded, $visits,
versions AS (
    SELECT * EXCLUDE (delivered)
    FROM (SELECT *, 0 AS delivered FROM patients UNION ALL SELECT *, 1 FROM patient_updates)
    QUALIFY row_number() OVER (PARTITION BY patient_id, created_at ORDER BY delivered DESC) = 1
),
changes AS (
    SELECT * FROM versions
    QUALIFY [mrn, dob::VARCHAR, gender, zip_code] IS DISTINCT FROM
        lag([mrn, dob::VARCHAR, gender, zip_code]) OVER (PARTITION BY patient_id ORDER BY created_at)
),
periods AS (
    SELECT *, lead(created_at) OVER in_time AS valid_to, row_number() OVER in_time = 1 AS is_first
    FROM changes
    WINDOW in_time AS (PARTITION BY patient_id ORDER BY created_at)
)
SELECT patient_id, created_at AS valid_from, valid_to, valid_to IS NULL AS is_current, mrn, dob, gender, zip_code,
    (
        SELECT count(*) FROM current_visits
        WHERE patient_id = periods.patient_id
            AND (is_first OR starts_at >= periods.created_at) AND (valid_to IS NULL OR starts_at < valid_to)
    ) AS appt_count
FROM periods
