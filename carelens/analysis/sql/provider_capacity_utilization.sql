WITH $loaded, $visits, $duty_time,
by_week AS (
    SELECT provider_id, is_free, monday::DATE AS week_start,
        epoch_us(least(until, monday + INTERVAL 7 DAY)) - epoch_us(greatest(since, monday)) AS micros
    FROM (SELECT *, unnest(range(date_trunc('week', since)::TIMESTAMP, until, INTERVAL 7 DAY)) AS monday FROM duty_time)
),
rostered AS (
    SELECT provider_id, week_start, sum(micros) // 60000000 AS on_duty, sum(micros) FILTER (is_free) // 60000000 AS idle
    FROM by_week
    GROUP BY ALL
),
booked AS (
    SELECT provider_id, date_trunc('week', appointment_date)::DATE AS week_start, sum(duration_mins) AS taken,
        sum(duration_mins) FILTER (outcome = 'completed') AS delivered,
        sum(duration_mins) FILTER (outcome = 'noshow') AS missed
    FROM slots
    GROUP BY ALL
)
SELECT provider_id, week_start,
    coalesce(on_duty, 0)::BIGINT AS rostered_mins, coalesce(idle, 0)::BIGINT AS unbooked_mins,
    coalesce(taken, 0)::BIGINT AS booked_mins, coalesce(delivered, 0)::BIGINT AS delivered_mins,
    coalesce(missed, 0)::BIGINT AS no_show_mins, delivered_mins / nullif(rostered_mins, 0) AS capacity_utilization
FROM rostered FULL JOIN booked USING (provider_id, week_start)
