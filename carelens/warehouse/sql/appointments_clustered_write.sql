SELECT date_trunc('month', appointment_date)::DATE AS month_start, clinic_id, provider_id, count(*) AS row_count,
    min(appointment_date) AS first_date, max(appointment_date) AS last_date, sum(duration_mins)::BIGINT AS duration_sum
FROM appointments
GROUP BY ALL
