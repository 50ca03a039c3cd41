WITH shifts AS (SELECT * FROM provider_rosters WHERE closes_at > opens_at),
cuts AS (
    SELECT provider_id, unnest([opens_at, closes_at]) AS cut FROM shifts
    UNION
    SELECT provider_id, unnest(range(date_trunc('week', opens_at)::TIMESTAMP, closes_at, INTERVAL 7 DAY)) FROM shifts
),
pieces AS (SELECT provider_id, cut AS since, lead(cut) OVER (PARTITION BY provider_id ORDER BY cut) AS until FROM cuts),
conflicts AS (
    SELECT provider_id, since, until, count(DISTINCT clinic_id) AS clinics
    FROM pieces JOIN shifts USING (provider_id)
    WHERE opens_at <= since AND since < closes_at
    GROUP BY provider_id, since, until
    HAVING clinics > 1
)
SELECT provider_id, date_trunc('week', since)::DATE AS week_start,
    (sum(epoch_us(until) - epoch_us(since)) // 60000000)::BIGINT AS conflict_mins,
    min(since) AS first_conflict_at, max(clinics) AS peak_clinics
FROM conflicts
GROUP BY ALL
