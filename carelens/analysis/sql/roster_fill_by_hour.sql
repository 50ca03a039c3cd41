WITH $loaded, $visits, $duty_time,
by_hour AS (
    SELECT provider_id, is_free, hour,
        epoch_us(least(until, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(since, hour)) AS micros
    FROM (SELECT *, unnest(range(date_trunc('hour', since), until, INTERVAL 1 HOUR)) AS hour FROM duty_time)
    WHERE hour < DATE '2026-02-24'
)
SELECT specialty, dayname(hour) AS day_name, hour(hour)::INTEGER AS start_hour,
    count(DISTINCT provider_id) AS provider_count, (sum(micros) // 60000000)::BIGINT AS rostered_mins,
    (sum(if(is_free, 0, micros)) // 60000000)::BIGINT AS booked_mins,
    sum(if(is_free, 0, micros)) / sum(micros) AS fill_rate
FROM by_hour JOIN providers USING (provider_id)
GROUP BY ALL
