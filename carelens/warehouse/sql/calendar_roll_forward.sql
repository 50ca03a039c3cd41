WITH $loaded, $visits,
coverage AS (
    SELECT 'kpi' AS view_name, clinic_id, date_inside AS was_in,
        appointment_date BETWEEN DATE '2024-09-24' AND DATE '2026-04-23' AS is_in
    FROM known_visits
    UNION ALL
    SELECT 'detail', clinic_id, date_inside AND booking_inside,
        least(appointment_date, booked_date) >= DATE '2024-09-24'
            AND greatest(appointment_date, booked_date) <= DATE '2026-04-23'
    FROM known_visits
)
SELECT view_name, clinic_id,
    count(*) FILTER (was_in) AS before_count, count(*) FILTER (NOT is_in) AS left_count,
    count(*) FILTER (NOT was_in) AS entered_count, count(*) FILTER (is_in) AS after_count
FROM coverage
WHERE was_in OR is_in
GROUP BY ALL
