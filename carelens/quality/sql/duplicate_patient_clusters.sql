WITH RECURSIVE $loaded,
ties AS (
    SELECT patient_id AS a, min(patient_id) OVER (PARTITION BY lower(trim(mrn, ' '))) AS b
    FROM latest_patients
    WHERE trim(mrn, ' ') <> ''
    UNION
    SELECT patient_id, min(patient_id) OVER (PARTITION BY dob, gender, zip_code)
    FROM latest_patients
    WHERE zip_code <> '' AND dob <> DATE '1900-01-01'
),
links AS (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
reached (origin, patient_id) AS (
    SELECT patient_id, patient_id FROM latest_patients
    UNION
    SELECT origin, b FROM reached JOIN links ON a = patient_id WHERE b > origin
),
labelled AS (SELECT patient_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM labelled
