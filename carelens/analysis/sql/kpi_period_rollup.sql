WITH $loaded, $visits,
in_periods AS (
    SELECT *, unnest(['month', 'quarter', 'year', 'total']) AS period_grain,
        unnest([
            strftime(appointment_date, '%Y-%m'), year(appointment_date) || '-Q' || quarter(appointment_date),
            strftime(appointment_date, '%Y'), 'all'
        ]) AS period_label
    FROM kpi_visits
)
SELECT clinic_id, period_grain, period_label, count(*) AS appt_count,
    count_if(outcome = 'noshow') / count(*) AS no_show_rate,
    count_if(outcome = 'canceled') / count(*) AS cancel_rate,
    count_if(outcome = 'completed') / count(*) AS utilization_rate,
    sum(wait_days) / count(*) AS avg_wait_days
FROM in_periods
GROUP BY ALL
