WITH $loaded, $visits, $duty_time,
free_time AS (
    SELECT provider_id, greatest(since, TIMESTAMP '2026-02-25') AS since, until,
        duty_time.since IS DISTINCT FROM lag(until) OVER (PARTITION BY provider_id ORDER BY until) AS starts_run
    FROM duty_time
    WHERE is_free AND until > TIMESTAMP '2026-02-25'
),
runs AS (
    SELECT provider_id, min(since) AS since, max(until) AS until
    FROM (SELECT *, count_if(starts_run) OVER (PARTITION BY provider_id ORDER BY until) AS run FROM free_time)
    GROUP BY provider_id, run
),
openings AS (
    SELECT provider_id, list(opening ORDER BY opening) AS starts
    FROM (
        SELECT provider_id, unnest(generate_series(since, until - INTERVAL 30 MINUTE, INTERVAL 30 MINUTE)) AS opening
        FROM runs
    )
    GROUP BY provider_id
)
SELECT provider_id, specialty, coalesce(len(starts), 0) AS opening_count,
    starts[1] AS first_opening_at, starts[3] AS third_opening_at,
    (starts[3]::DATE - DATE '2026-02-24')::INTEGER AS days_to_third
FROM providers LEFT JOIN openings USING (provider_id)
WHERE active_flag
