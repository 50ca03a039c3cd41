WITH $loaded, $visits,
repeaters AS (
    SELECT clinic_id, patient_id, mrn, count(*) AS appt_count, count(*) FILTER (outcome = 'noshow') AS no_show_count,
        max(appointment_date) FILTER (outcome = 'noshow') AS last_no_show_date
    FROM current_visits JOIN latest_patients USING (patient_id)
    WHERE appointment_date BETWEEN DATE '2025-02-25' AND DATE '2026-02-24'
    GROUP BY ALL
    HAVING no_show_count >= 2
)
SELECT clinic_id,
    (row_number() OVER (
        PARTITION BY clinic_id ORDER BY no_show_count DESC, last_no_show_date DESC, patient_id
    ))::INTEGER AS list_rank,
    patient_id, mrn, appt_count, no_show_count, last_no_show_date
FROM repeaters
QUALIFY list_rank <= 20
