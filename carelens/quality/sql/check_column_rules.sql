WITH rules (position, column_name, rule_name) AS (
    VALUES (1, 'patient_id', 'not_null'), (2, 'mrn', 'not_null'), (3, 'dob', 'not_null'), (4, 'gender', 'not_null'),
        (5, 'created_at', 'not_null'), (6, 'mrn', 'max_length'), (7, 'gender', 'max_length'),
        (8, 'zip_code', 'max_length'), (9, 'patient_id', 'type'), (10, 'dob', 'type'), (11, 'created_at', 'type')
),
verdicts AS (
    SELECT intake_id, unnest(range(1, 12)) AS position, unnest([
        patient_id IS NULL, mrn IS NULL, dob IS NULL, gender IS NULL, created_at IS NULL,
        length(mrn) > 20, length(gender) > 10, length(zip_code) > 10,
        patient_id IS NOT NULL AND NOT (
            patient_id SIMILAR TO '-?[0-9]+' AND try_cast(patient_id AS BIGINT) IS NOT NULL
        ),
        dob IS NOT NULL AND NOT (
            dob SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND dob >= '0001' AND try_cast(dob AS DATE) IS NOT NULL
        ),
        created_at IS NOT NULL AND NOT (
            created_at SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'
            AND created_at >= '0001' AND try_cast(created_at AS TIMESTAMP) IS NOT NULL
        )
    ]) AS is_broken
    FROM patient_intake
),
broken AS (SELECT * FROM verdicts WHERE is_broken)
SELECT column_name, rule_name, count(intake_id) AS violations, min(intake_id) AS first_intake_id,
    NOT EXISTS (FROM broken) AS load_allowed
FROM rules LEFT JOIN broken USING (position)
GROUP BY column_name, rule_name
