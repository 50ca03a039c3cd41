WITH $loaded, $visits,
daily AS (
    SELECT clinic_id, appointment_date, count(*) AS visits, count(*) FILTER (outcome = 'noshow') AS no_shows
    FROM kpi_visits
    GROUP BY ALL
),
days AS (
    SELECT clinic_id, unnest(generate_series(DATE '2024-08-24', DATE '2026-03-26', INTERVAL 1 DAY))::DATE AS cal_date
    FROM (SELECT DISTINCT clinic_id FROM daily)
),
rates AS (
    SELECT days.clinic_id, cal_date, coalesce(sum(visits), 0)::BIGINT AS appt_count,
        coalesce(sum(no_shows), 0)::BIGINT AS no_show_count, sum(no_shows) / sum(visits) AS no_show_rate
    FROM days
    LEFT JOIN daily ON daily.clinic_id = days.clinic_id AND appointment_date BETWEEN cal_date - 27 AND cal_date
    GROUP BY ALL
)
SELECT rates.*, earlier.no_show_rate AS previous_rate
FROM rates
LEFT JOIN rates AS earlier ON earlier.clinic_id = rates.clinic_id AND earlier.cal_date = rates.cal_date - 28
