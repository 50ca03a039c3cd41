WITH $loaded, $visits,
in_order AS (
    SELECT *,
        count(*) FILTER (outcome = 'completed') OVER by_time AS visits_kept,
        lead(appointment_id) OVER by_time IS NULL AS is_last
    FROM current_visits
    WHERE outcome IN ('completed', 'noshow')
    WINDOW by_time AS (PARTITION BY patient_id ORDER BY starts_at, appointment_id)
)
SELECT patient_id, first(appointment_id ORDER BY starts_at, appointment_id) AS first_appointment_id,
    min(appointment_date) AS first_date, max(appointment_date) AS last_date, count(*) AS streak_length,
    bool_or(is_last) AS is_open
FROM in_order
WHERE outcome = 'noshow'
GROUP BY patient_id, visits_kept
HAVING count(*) >= 2
