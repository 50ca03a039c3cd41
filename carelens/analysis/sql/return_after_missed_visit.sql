WITH $loaded, $visits
SELECT missed.appointment_id, missed.patient_id,
    CASE missed.outcome WHEN 'noshow' THEN 'NoShow' ELSE 'Canceled' END AS missed_as,
    later.appointment_id AS return_appointment_id,
    (later.appointment_date - missed.appointment_date)::INTEGER AS days_to_return,
    later.provider_id = missed.provider_id AS same_provider
FROM current_visits AS missed
LEFT JOIN (FROM current_visits WHERE outcome = 'completed') AS later
    ON later.patient_id = missed.patient_id AND later.appointment_date > missed.appointment_date
WHERE missed.outcome IN ('noshow', 'canceled')
QUALIFY row_number() OVER (PARTITION BY missed.appointment_id ORDER BY later.starts_at, later.appointment_id) = 1
