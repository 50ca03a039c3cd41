WITH versions AS (
    SELECT clinic_id, (created_at::DATE - appointment_date)::INTEGER AS delay,
        created_at > min(created_at) OVER (PARTITION BY appointment_id) AS has_earlier
    FROM (SELECT DISTINCT * FROM appointments)
)
SELECT clinic_id, count(*) AS version_count,
    count(*) FILTER (delay <= 0) AS on_time_count, count(*) FILTER (delay BETWEEN 1 AND 7) AS within_week_count,
    count(*) FILTER (delay BETWEEN 8 AND 30) AS within_month_count, count(*) FILTER (delay > 30) AS later_count,
    max(delay) AS max_delay_days, count(*) FILTER (delay > 0 AND has_earlier) AS correction_count
FROM versions
GROUP BY ALL
