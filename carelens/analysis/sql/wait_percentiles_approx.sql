WITH $loaded, $visits,
sorted AS (
    SELECT clinic_id, month_start, count(*) AS appt_count, list(wait_days ORDER BY wait_days) AS waits
    FROM detail_visits
    GROUP BY ALL
)
SELECT clinic_id, month_start, appt_count,
    waits[(50 * appt_count + 99) // 100] AS p50_days,
    waits[(90 * appt_count + 99) // 100] AS p90_days,
    waits[(99 * appt_count + 99) // 100] AS p99_days
FROM sorted
