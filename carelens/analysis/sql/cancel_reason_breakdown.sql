WITH $loaded, $visits
SELECT clinic_id,
    coalesce(nullif(trim(regexp_replace(lower(cancel_reason), '[ \t\r\n]+', ' ', 'g'), ' '), ''), 'patient request')
        AS reason,
    count(*) FILTER (outcome = 'canceled') AS cancel_count,
    count(*) FILTER (outcome = 'rescheduled') AS rescheduled_count,
    count(*) / sum(count(*)) OVER (PARTITION BY clinic_id) AS clinic_share
FROM current_visits
WHERE outcome IN ('canceled', 'rescheduled')
GROUP BY clinic_id, reason
