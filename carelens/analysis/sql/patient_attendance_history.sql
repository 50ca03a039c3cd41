WITH $loaded, $visits
SELECT own.appointment_id, own.patient_id, count(earlier.appointment_id) AS prior_count,
    count(*) FILTER (earlier.outcome = 'completed') AS prior_completed,
    count(*) FILTER (earlier.outcome = 'noshow') AS prior_no_shows,
    max(earlier.appointment_date) FILTER (earlier.outcome = 'noshow') AS last_no_show_date
FROM current_visits AS own
LEFT JOIN current_visits AS earlier
    ON earlier.patient_id = own.patient_id AND earlier.appointment_date < least(own.booked_date, own.appointment_date)
GROUP BY ALL
