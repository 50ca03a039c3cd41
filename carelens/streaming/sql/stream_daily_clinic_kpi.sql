WITH $loaded, $visits,
totals AS (
    SELECT clinic_id, appointment_date, count(*) AS appt_count,
        count(*) FILTER (outcome = 'completed') AS completed_count,
        count(*) FILTER (outcome = 'noshow') AS no_show_count,
        count(*) FILTER (outcome = 'canceled') AS cancel_count,
        sum(wait_days)::BIGINT AS waited
    FROM kpi_visits
    GROUP BY ALL
)
SELECT * EXCLUDE (waited),
    ((20000 * no_show_count + appt_count) // (2 * appt_count) * 0.01)::DECIMAL(5, 2) AS no_show_rate_pct,
    (sign(waited) * ((200 * abs(waited) + appt_count) // (2 * appt_count)) * 0.01)::DECIMAL(10, 2) AS avg_wait_days
FROM totals
