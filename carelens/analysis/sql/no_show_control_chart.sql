WITH $loaded, $visits,
weekly AS (
    SELECT clinic_id, date_trunc('week', appointment_date)::DATE AS week_start, count(*) AS appt_count,
        count(*) FILTER (outcome = 'noshow') AS no_show_count
    FROM kpi_visits
    WHERE outcome IN ('completed', 'noshow')
    GROUP BY ALL
),
compared AS (
    SELECT weekly.*, sum(earlier.appt_count) AS earlier_count, sum(earlier.no_show_count) AS earlier_no_shows
    FROM weekly
    LEFT JOIN weekly AS earlier
        ON earlier.clinic_id = weekly.clinic_id AND weekly.week_start - earlier.week_start BETWEEN 1 AND 26 * 7
    GROUP BY ALL
),
pooled AS (SELECT *, (no_show_count + earlier_no_shows) / (appt_count + earlier_count) AS rate FROM compared)
SELECT clinic_id, week_start, appt_count, no_show_count, no_show_count / appt_count AS no_show_rate,
    earlier_no_shows / earlier_count AS baseline_rate,
    (no_show_rate - baseline_rate) / nullif(sqrt(rate * (1 - rate) * (1 / appt_count + 1 / earlier_count)), 0)
        AS z_score,
    (abs(z_score) > 3) IS TRUE AS is_unusual
FROM pooled
