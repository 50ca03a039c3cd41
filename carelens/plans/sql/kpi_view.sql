-- Ratios are rounded in whole hundredths, so that halves go away from zero exactly.
kpi_totals AS (
    SELECT appointment_date,
        year(appointment_date)::INTEGER AS cal_year, month(appointment_date)::INTEGER AS cal_month,
        monthname(appointment_date) AS month_name, quarter(appointment_date)::INTEGER AS cal_quarter,
        clinic_name, provider_name, specialty, appt_type_name,
        count(*) AS appt_count,
        count(*) FILTER (outcome = 'completed') AS completed_count,
        count(*) FILTER (outcome = 'noshow') AS no_show_count,
        count(*) FILTER (outcome = 'canceled') AS cancel_count,
        sum(wait_days)::BIGINT AS waited
    FROM kpi_visits
    GROUP BY ALL
),
kpi_view AS (
    SELECT * EXCLUDE (waited),
        ((20000 * no_show_count + appt_count) // (2 * appt_count) * 0.01)::DECIMAL(5, 2) AS no_show_rate_pct,
        ((20000 * cancel_count + appt_count) // (2 * appt_count) * 0.01)::DECIMAL(5, 2) AS cancel_rate_pct,
        ((20000 * completed_count + appt_count) // (2 * appt_count) * 0.01)::DECIMAL(5, 2) AS utilization_pct,
        (sign(waited) * ((200 * abs(waited) + appt_count) // (2 * appt_count)) * 0.01)::DECIMAL(10, 2) AS avg_wait_days
    FROM kpi_totals
)
