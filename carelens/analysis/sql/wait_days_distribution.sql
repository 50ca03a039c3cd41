WITH $loaded, $visits,
sorted AS (
    SELECT specialty, appt_type_name, count(*) AS appt_count, list(wait_days ORDER BY wait_days) AS waits
    FROM detail_visits
    GROUP BY ALL
)
SELECT specialty, appt_type_name, appt_count, list_sum(waits) / appt_count AS avg_wait_days,
    waits[(50 * appt_count + 99) // 100] AS p50_days,
    waits[(90 * appt_count + 99) // 100] AS p90_days,
    waits[(99 * appt_count + 99) // 100] AS p99_days,
    waits[-1] AS max_days, len([wait FOR wait IN waits IF wait > 30]) AS over_30_count
FROM sorted
