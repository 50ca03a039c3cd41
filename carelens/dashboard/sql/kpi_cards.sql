WITH $loaded, $visits, $kpi_view,
hundredths AS (
    SELECT count(*) AS kpi_rows,
        sum(100 * no_show_rate_pct)::BIGINT AS no_show, sum(100 * cancel_rate_pct)::BIGINT AS cancel,
        sum(100 * utilization_pct)::BIGINT AS utilization, sum(100 * avg_wait_days)::BIGINT AS waited
    FROM kpi_view
)
SELECT kpi_rows,
    no_show / (100 * kpi_rows) AS mean_no_show_pct, cancel / (100 * kpi_rows) AS mean_cancel_pct,
    utilization / (100 * kpi_rows) AS mean_utilization_pct, waited / (100 * kpi_rows) AS mean_avg_wait_days,
    ((no_show + 5 * kpi_rows) // (10 * kpi_rows) * 0.1)::VARCHAR || '%' AS no_show_label,
    ((2 * cancel + kpi_rows) // (2 * kpi_rows) * 0.01)::VARCHAR || '%' AS cancel_label
FROM hundredths
