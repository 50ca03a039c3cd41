WITH $loaded, $visits
SELECT own.appointment_id, own.provider_id, own.starts_at, own.ends_at, count(*) AS overlap_count
FROM slots AS own
JOIN slots AS other
    ON other.provider_id = own.provider_id
    AND other.appointment_id <> own.appointment_id
    AND other.starts_at < own.ends_at
    AND own.starts_at < other.ends_at
GROUP BY ALL
