WITH $loaded,
respelled AS (
    SELECT *,
        CASE lower(regexp_replace(status, '[^A-Za-z]', '', 'g'))
            WHEN 'completed' THEN 'Completed'
            WHEN 'noshow' THEN 'NoShow'
            WHEN 'canceled' THEN 'Canceled'
            WHEN 'cancelled' THEN 'Canceled'
            WHEN 'rescheduled' THEN 'Rescheduled'
            ELSE status
        END AS new_status,
        CASE WHEN booked_date <= appointment_date THEN booked_date ELSE appointment_date - 7 END AS new_booked_date,
        CASE
            WHEN new_status NOT IN ('Canceled', 'Rescheduled') THEN NULL
            WHEN trim(cancel_reason, ' ') <> '' THEN cancel_reason
            ELSE 'Patient request'
        END AS new_reason
    FROM latest_appointments
)
SELECT * EXCLUDE (new_status, new_booked_date, new_reason)
    REPLACE (new_status AS status, new_booked_date AS booked_date, new_reason AS cancel_reason),
    new_status <> respelled.status
        OR new_booked_date <> respelled.booked_date
        OR new_reason IS DISTINCT FROM respelled.cancel_reason AS was_changed
FROM respelled
