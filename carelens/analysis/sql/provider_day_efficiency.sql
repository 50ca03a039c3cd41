WITH $loaded, $visits,
in_order AS (
    SELECT *,
        max(ends_at) OVER (
            PARTITION BY provider_id, appointment_date ORDER BY starts_at, appointment_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS busy_until
    FROM slots
)
SELECT provider_id, appointment_date, count(*) AS slot_count, sum(duration_mins)::BIGINT AS booked_mins,
    coalesce(sum(duration_mins) FILTER (outcome = 'completed'), 0)::BIGINT AS completed_mins,
    coalesce(sum(duration_mins) FILTER (outcome = 'noshow'), 0)::BIGINT AS no_show_mins,
    coalesce(sum(date_diff('second', busy_until, starts_at)) FILTER (starts_at > busy_until), 0)::BIGINT // 60
        AS idle_mins,
    completed_mins / booked_mins AS minute_utilization
FROM in_order
GROUP BY provider_id, appointment_date
