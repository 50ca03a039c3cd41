-- The sets of appointments that reports are about.
current_visits AS (
    SELECT *,
        lower(rtrim(status, ' ')) AS outcome,
        (appointment_date - booked_date)::INTEGER AS wait_days,
        date_trunc('month', appointment_date)::DATE AS month_start,
        appointment_date + start_time::TIME AS starts_at,
        appointment_date + start_time::TIME + to_minutes(duration_mins) AS ends_at,
        dayname(appointment_date) AS day_name,
        CASE
            WHEN start_time < '10' THEN '8-10'
            WHEN start_time < '12' THEN '10-12'
            WHEN start_time < '14' THEN '12-2'
            WHEN start_time < '16' THEN '2-4'
            ELSE '4-6'
        END AS hour_bucket,
        appointment_date BETWEEN $calendar AS date_inside,
        booked_date BETWEEN $calendar AS booking_inside
    FROM latest_appointments
),
slots AS (SELECT * FROM current_visits WHERE duration_mins > 0 AND outcome NOT IN ('canceled', 'rescheduled')),
known_visits AS (
    SELECT current_visits.*, mrn, dob, gender, zip_code, provider_name, specialty, active_flag,
        clinic_name, city, state_code, appt_type_name
    FROM current_visits
    JOIN latest_patients USING (patient_id)
    JOIN providers USING (provider_id)
    JOIN clinics USING (clinic_id)
    JOIN appointment_types USING (appt_type_id)
),
kpi_visits AS (SELECT * FROM known_visits WHERE date_inside),
detail_visits AS (SELECT * FROM kpi_visits WHERE booking_inside)
