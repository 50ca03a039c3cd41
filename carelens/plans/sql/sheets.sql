sheets AS (
    SELECT 'no_show_card' AS sheet, '' AS row_label, '' AS col_label, avg(no_show_rate_pct) AS measure FROM kpi_view
    UNION ALL SELECT 'cancel_card', '', '', avg(cancel_rate_pct) FROM kpi_view
    UNION ALL SELECT 'wait_card', '', '', avg(avg_wait_days) FROM kpi_view
    UNION ALL SELECT 'utilization_card', '', '', avg(utilization_pct) FROM kpi_view
    UNION ALL SELECT 'by_provider', provider_name, '', avg(no_show_rate_pct) FROM kpi_view GROUP BY provider_name
    UNION ALL
    SELECT 'weekly_trend', week_number::VARCHAR, '', count_if(outcome = 'noshow') / count(*)
    FROM weekly_visits
    GROUP BY week_number
    UNION ALL
    SELECT 'heatmap', day_name, hour_bucket, count_if(outcome = 'noshow') / count(*)
    FROM detail_visits
    GROUP BY day_name, hour_bucket
)
