WITH $loaded, $visits,
loads AS (
    SELECT clinic_id, appointment_date, own.appointment_id, own.start_time, count(*) AS under_way
    FROM slots AS own JOIN slots AS other USING (clinic_id, appointment_date)
    WHERE other.starts_at <= own.starts_at AND own.starts_at < other.ends_at
    GROUP BY ALL
)
SELECT clinic_id, appointment_date, count(*) AS slot_count, max(under_way) AS peak_count,
    first(start_time ORDER BY under_way DESC, start_time) AS peak_time
FROM loads
GROUP BY ALL
