WITH $loaded, $visits,
queued AS (
    SELECT provider_id, starts_at, clinic_id, duration_mins, appointment_date - created_at::DATE AS days,
        row_number() OVER (PARTITION BY provider_id, starts_at ORDER BY created_at::DATE, clinic_id, duration_mins)
            AS place,
        (
            SELECT count(*) FROM slots
            WHERE slots.provider_id = off.provider_id AND slots.starts_at = off.starts_at
                AND slots.booked_date >= off.created_at::DATE
        ) AS later_bookings
    FROM current_visits AS off
    WHERE duration_mins > 0 AND outcome IN ('canceled', 'rescheduled')
),
-- A call-off is refilled if, from each one ahead of it in the queue, enough bookings follow to reach it.
freed AS (
    SELECT own.clinic_id, own.duration_mins, own.days,
        bool_and(ahead.later_bookings > own.place - ahead.place) AS is_refilled
    FROM queued AS own
    JOIN queued AS ahead USING (provider_id, starts_at)
    WHERE ahead.place <= own.place
    GROUP BY provider_id, starts_at, own.place, own.clinic_id, own.duration_mins, own.days
)
SELECT clinic_id,
    CASE WHEN days >= 8 THEN '8+' WHEN days >= 3 THEN '3-7' WHEN days >= 1 THEN '1-2' ELSE 'same day or later' END
        AS notice,
    count(*) AS freed_count, count(*) FILTER (is_refilled) AS refilled_count,
    refilled_count / freed_count AS refill_rate,
    coalesce(sum(duration_mins) FILTER (NOT is_refilled), 0)::BIGINT AS lost_mins
FROM freed
GROUP BY clinic_id, notice
