WITH $loaded, $visits, $duty_time,
measured AS (
    SELECT *, (
        SELECT coalesce(sum(epoch_us(until) - epoch_us(since)), 0) FROM duty_time
        WHERE provider_id = slots.provider_id AND starts_at <= since AND since < ends_at
    ) AS covered
    FROM slots
)
SELECT appointment_id, provider_id, clinic_id, starts_at, duration_mins,
    (duration_mins - covered // 60000000)::INTEGER AS uncovered_mins, covered = 0 AS is_wholly_uncovered,
    appointment_date > DATE '2026-02-24' AS is_upcoming
FROM measured
WHERE uncovered_mins > 0
