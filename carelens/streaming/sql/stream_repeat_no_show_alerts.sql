WITH $loaded, $visits,
no_shows AS (SELECT patient_id, appointment_date FROM current_visits WHERE outcome = 'noshow'),
triggers AS (
    SELECT patient_id, days.appointment_date, count(*) AS recent
    FROM (SELECT DISTINCT * FROM no_shows) AS days JOIN no_shows USING (patient_id)
    WHERE no_shows.appointment_date BETWEEN days.appointment_date - 89 AND days.appointment_date
    GROUP BY ALL
    HAVING recent >= 3
)
SELECT patient_id, min(appointment_date) AS first_alert_date, max(appointment_date) AS last_alert_date,
    max(recent) AS peak_no_shows
FROM triggers
GROUP BY ALL
