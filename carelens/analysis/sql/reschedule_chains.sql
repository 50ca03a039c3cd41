WITH RECURSIVE $loaded, $visits,
successors AS (
    SELECT moved.appointment_id AS reached_id,
        first(later.appointment_id ORDER BY later.starts_at, later.appointment_id) AS next_id
    FROM current_visits AS moved JOIN current_visits AS later USING (patient_id, appt_type_id)
    WHERE moved.outcome = 'rescheduled' AND later.appointment_date > moved.appointment_date
    GROUP BY ALL
),
walks (start_id, start_date, reached_id, hop_count) AS (
    SELECT appointment_id, appointment_date, appointment_id, 0 FROM current_visits WHERE outcome = 'rescheduled'
    UNION ALL
    SELECT start_id, start_date, next_id, hop_count + 1 FROM walks JOIN successors USING (reached_id)
)
SELECT start_id AS appointment_id, reached_id AS final_appointment_id, hop_count,
    (appointment_date - start_date)::INTEGER AS delay_days,
    CASE outcome
        WHEN 'completed' THEN 'Completed'
        WHEN 'noshow' THEN 'NoShow'
        WHEN 'canceled' THEN 'Canceled'
        WHEN 'rescheduled' THEN 'unresolved'
        ELSE 'other'
    END AS final_outcome
FROM walks
ANTI JOIN successors USING (reached_id)
JOIN current_visits ON current_visits.appointment_id = reached_id
