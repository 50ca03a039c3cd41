WITH $loaded, $visits, $kpi_view,
bars AS (
    SELECT provider_name, count(*) AS kpi_rows,
        sum(100 * no_show_rate_pct)::BIGINT / (100 * count(*)) AS mean_no_show_pct,
        regexp_replace(lower(provider_name), '([0-9]+)', repeat('0', 100) || '\1', 'g') AS overpadded
    FROM kpi_view
    GROUP BY provider_name
)
SELECT provider_name, kpi_rows, mean_no_show_pct,
    row_number() OVER (ORDER BY regexp_replace(overpadded, '[0-9]*([0-9]{100})', '\1', 'g') DESC, provider_name DESC)
        AS sort_position
FROM bars
