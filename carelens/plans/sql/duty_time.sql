-- The time on duty, cut wherever a shift or slot of the provider starts or ends.
shifts AS (SELECT * FROM provider_rosters WHERE closes_at > opens_at),
cuts AS (
    SELECT provider_id, unnest([opens_at, closes_at]) AS cut FROM shifts
    UNION
    SELECT provider_id, unnest([starts_at, ends_at]) FROM slots
),
duty_time AS (
    SELECT *,
        NOT EXISTS (FROM slots WHERE provider_id = piece.provider_id AND starts_at <= since AND since < ends_at) AS is_free
    FROM (SELECT provider_id, cut AS since, lead(cut) OVER (PARTITION BY provider_id ORDER BY cut) AS until FROM cuts)
        AS piece
    WHERE EXISTS (FROM shifts WHERE provider_id = piece.provider_id AND opens_at <= since AND since < closes_at)
)
