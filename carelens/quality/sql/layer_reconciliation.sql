WITH $loaded, $visits,
layers AS (
    SELECT 'raw' AS layer, clinic_id, appointment_date FROM appointments
    UNION ALL SELECT 'distinct', clinic_id, appointment_date FROM (SELECT DISTINCT * FROM appointments)
    UNION ALL SELECT 'current', clinic_id, appointment_date FROM current_visits
    UNION ALL SELECT 'fact', clinic_id, appointment_date FROM known_visits
    UNION ALL SELECT 'kpi', clinic_id, appointment_date FROM kpi_visits
    UNION ALL SELECT 'detail', clinic_id, appointment_date FROM detail_visits
)
SELECT clinic_id, date_trunc('month', appointment_date)::DATE AS month_start,
    count(*) FILTER (layer = 'raw') AS raw_rows, count(*) FILTER (layer = 'distinct') AS distinct_rows,
    count(*) FILTER (layer = 'current') AS current_count, count(*) FILTER (layer = 'fact') AS fact_count,
    count(*) FILTER (layer = 'kpi') AS kpi_count, count(*) FILTER (layer = 'detail') AS detail_count
FROM layers
GROUP BY ALL
