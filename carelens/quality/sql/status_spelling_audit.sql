WITH $loaded,
words (spelling, word) AS (
    VALUES ('completed', 'Completed'), ('noshow', 'NoShow'), ('canceled', 'Canceled'), ('cancelled', 'Canceled'),
        ('rescheduled', 'Rescheduled')
),
statuses AS (
    SELECT status, count(*) AS appt_count, count(DISTINCT clinic_id) AS clinic_count
    FROM latest_appointments
    GROUP BY ALL
)
SELECT statuses.*, counted.word AS counted_as, meant.word AS likely_meant,
    meant.word IS NOT NULL AND counted.word IS NULL AS is_missed
FROM statuses
LEFT JOIN words AS counted ON counted.spelling = lower(rtrim(status, ' ')) AND counted.spelling <> 'cancelled'
LEFT JOIN words AS meant ON meant.spelling = lower(regexp_replace(status, '[^A-Za-z]', '', 'g'))
