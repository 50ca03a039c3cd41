-- Each line split into its RFC 4180 fields. It is well quoted if the fields add up to the whole line.
split_lines AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS written
    FROM appointment_lines
),
unquoted_lines AS (
    SELECT *,
        line_text = '' OR starts_with(line_text, 'appointment_id,') AS is_skipped,
        len(written) = 12 AND array_to_string(written, ',') = line_text AS is_well_formed,
        [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '') FOR field IN written]
            AS f
    FROM split_lines
),
accepted_lines AS (
    SELECT line_id,
        try_cast(f[1] AS BIGINT) AS appointment_id, try_cast(f[2] AS BIGINT) AS patient_id,
        try_cast(f[3] AS BIGINT) AS provider_id, try_cast(f[4] AS BIGINT) AS clinic_id,
        try_cast(f[5] AS BIGINT) AS appt_type_id,
        try_cast(f[6] AS DATE) AS booked_date, try_cast(f[7] AS DATE) AS appointment_date, f[8] AS start_time,
        try_cast(f[9] AS INTEGER) AS duration_mins, f[10] AS status, f[11] AS cancel_reason,
        try_cast(f[12] AS TIMESTAMP) AS created_at
    FROM unquoted_lines
    WHERE is_well_formed
        AND list_bool_and([coalesce(field SIMILAR TO '-?[0-9]+', false) FOR field IN f[1:5] || [f[9]]])
        AND list_bool_and([
            coalesce(field SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND field >= '0001', false)
            FOR field IN [f[6], f[7], f[12][:10]]
        ])
        AND f[8] SIMILAR TO '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'
        AND f[12][11:] SIMILAR TO ' ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'
        AND list_count([appointment_id, patient_id, provider_id, clinic_id, appt_type_id, duration_mins]) = 6
        AND list_count([booked_date, appointment_date, created_at]) = 3
        AND length(status) <= 20
        AND coalesce(length(cancel_reason), 0) <= 100
)
