WITH $desk_lines
SELECT file_name, count(*) AS line_count, count(*) FILTER (is_skipped) AS skipped_count,
    count(appointment_id) AS accepted_count,
    count(*) FILTER (NOT is_skipped AND appointment_id IS NULL) AS rejected_count,
    min(appointment_date) AS first_date, max(appointment_date) AS last_date
FROM unquoted_lines LEFT JOIN accepted_lines USING (line_id)
GROUP BY ALL
