WITH declared AS (
    SELECT table_name, column_name, ordinal_position::INTEGER AS column_position, data_type
    FROM information_schema.columns
    WHERE table_name IN ('clinics', 'providers', 'appointment_types', 'patients', 'appointments')
),
cells AS (
    SELECT 'clinics' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clinics) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'providers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM providers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'appointment_types', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM appointment_types) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'patients', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM patients) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'appointments', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM appointments) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT declared.table_name, declared.column_name, column_position,
    declared.column_name NOT IN ('zip_code', 'cancel_reason') AS is_required,
    count(cells.column_name) AS row_count,
    count(cells.column_name) - count(cell) AS null_count,
    (max(length(cell)) FILTER (data_type = 'VARCHAR'))::INTEGER AS max_length
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
