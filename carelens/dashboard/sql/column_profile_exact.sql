WITH $loaded, $visits, $kpi_view, $detail_view,
cells AS (
    SELECT 'kpi' AS view_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (FROM kpi_view UNION ALL BY NAME SELECT NULL AS specialty))
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'detail', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (FROM detail_view UNION ALL BY NAME SELECT NULL AS specialty))
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
),
counted AS (SELECT *, count(cell) AS times FROM cells GROUP BY ALL)
SELECT view_name, column_name, sum(times)::BIGINT AS value_count, count(cell) AS distinct_count,
    first(cell ORDER BY times DESC, cell) AS top_value, max(times) / nullif(sum(times), 0) AS top_share
FROM counted
GROUP BY ALL
