detail_view AS (
    SELECT appointment_id, appointment_date, booked_date, wait_days, start_time, duration_mins, status,
        clinic_name, city, state_code, provider_name, specialty, appt_type_name, gender, zip_code, dob
    FROM detail_visits
)
