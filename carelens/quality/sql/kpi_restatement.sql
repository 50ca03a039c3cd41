WITH $loaded, $visits,
candidates AS (
    SELECT DISTINCT appointment_id, date_trunc('month', appointment_date)::DATE AS month_start FROM appointments
),
at_close AS (
    SELECT * FROM candidates JOIN appointments USING (appointment_id)
    WHERE created_at::DATE <= last_day(month_start) + 5
    QUALIFY row_number() OVER (PARTITION BY appointment_id, month_start ORDER BY created_at DESC) = 1
),
both_times AS (
    SELECT true AS reported, clinic_id, month_start, lower(rtrim(status, ' ')) = 'noshow' AS missed
    FROM at_close
    WHERE date_trunc('month', appointment_date) = month_start
    UNION ALL
    SELECT false, clinic_id, month_start, outcome = 'noshow' FROM current_visits
)
SELECT clinic_id, month_start,
    count(*) FILTER (reported) AS reported_count, count(*) FILTER (reported AND missed) AS reported_no_shows,
    count(*) FILTER (NOT reported) AS current_count, count(*) FILTER (NOT reported AND missed) AS current_no_shows,
    current_no_shows / nullif(current_count, 0) - reported_no_shows / nullif(reported_count, 0) AS no_show_rate_change
FROM both_times
GROUP BY clinic_id, month_start
