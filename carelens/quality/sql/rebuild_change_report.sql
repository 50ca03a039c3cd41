WITH old_rows AS (WITH $loaded, $visits, $detail_view SELECT * FROM detail_view),
new_rows AS (WITH $all_delivered, $visits, $detail_view SELECT * FROM detail_view),
old_cells AS (
    FROM (SELECT appointment_id, COLUMNS(* EXCLUDE (appointment_id))::VARCHAR FROM old_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (appointment_id)))
),
new_cells AS (
    FROM (SELECT appointment_id, COLUMNS(* EXCLUDE (appointment_id))::VARCHAR FROM new_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (appointment_id)))
)
SELECT appointment_id, 'changed' AS change_type, string_agg(column_name, ',' ORDER BY column_name) AS changed_columns
FROM old_cells JOIN new_cells USING (appointment_id, column_name)
WHERE old_cells.cell IS DISTINCT FROM new_cells.cell
GROUP BY appointment_id
UNION ALL SELECT appointment_id, 'added', NULL FROM new_rows ANTI JOIN old_rows USING (appointment_id)
UNION ALL SELECT appointment_id, 'removed', NULL FROM old_rows ANTI JOIN new_rows USING (appointment_id)
