SELECT * FROM appointments
UNION ALL
SELECT * REPLACE (
    CASE WHEN booked_date <= appointment_date THEN booked_date ELSE appointment_date - 7 END AS booked_date,
    CASE WHEN lower(rtrim(status, ' ')) IN ('canceled', 'rescheduled')
        THEN coalesce(cancel_reason, 'Patient request')
    END AS cancel_reason
)
FROM appointment_updates
