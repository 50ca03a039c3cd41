WITH checked AS (
    SELECT 'clinics' AS table_name, count(*) AS row_count, count(DISTINCT clinic_id) AS distinct_ids,
        max(created_at) AS last_created_at,
        sum(list_sum([
            clinic_id IS NULL, created_at IS NULL, (length(clinic_name) <= 100) IS NOT TRUE,
            (length(city) <= 50) IS NOT TRUE, (length(state_code) <= 2) IS NOT TRUE
        ])) AS broken
    FROM clinics
    UNION ALL
    SELECT 'providers', count(*), count(DISTINCT provider_id), max(created_at),
        sum(list_sum([
            provider_id IS NULL, active_flag IS NULL, created_at IS NULL,
            (length(provider_name) <= 100) IS NOT TRUE, (length(specialty) <= 50) IS NOT TRUE
        ]))
    FROM providers
    UNION ALL
    SELECT 'appointment_types', count(*), count(DISTINCT appt_type_id), max(created_at),
        sum(list_sum([
            appt_type_id IS NULL, default_duration_mins IS NULL, created_at IS NULL,
            (length(appt_type_name) <= 50) IS NOT TRUE
        ]))
    FROM appointment_types
    UNION ALL
    SELECT 'patients', count(*), count(DISTINCT patient_id), max(created_at),
        sum(list_sum([
            patient_id IS NULL, dob IS NULL, created_at IS NULL, (length(mrn) <= 20) IS NOT TRUE,
            (length(gender) <= 10) IS NOT TRUE, (length(zip_code) > 10) IS TRUE
        ]))
    FROM patients
    UNION ALL
    SELECT 'appointments', count(*), count(DISTINCT appointment_id), max(created_at),
        sum(list_sum([
            appointment_id IS NULL, patient_id IS NULL, provider_id IS NULL, clinic_id IS NULL, appt_type_id IS NULL,
            booked_date IS NULL, appointment_date IS NULL, start_time IS NULL, duration_mins IS NULL,
            created_at IS NULL, (length(status) <= 20) IS NOT TRUE, (length(cancel_reason) > 100) IS TRUE
        ]))
    FROM appointments
)
SELECT * EXCLUDE (broken), coalesce(broken, 0)::BIGINT AS violations, coalesce(broken, 0) = 0 AS loaded
FROM checked
