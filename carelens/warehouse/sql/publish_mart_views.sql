WITH $loaded, $visits
SELECT 'vw_appointment_kpi' AS view_name, month_start,
    count(DISTINCT (appointment_date, clinic_name, provider_name, specialty, appt_type_name)) AS row_count,
    count(*) AS appt_count, count(*) FILTER (outcome = 'noshow') AS no_show_count
FROM kpi_visits
GROUP BY month_start
UNION ALL
SELECT 'vw_appointment_detail', month_start, count(*), count(*), count(*) FILTER (outcome = 'noshow')
FROM detail_visits
GROUP BY month_start
