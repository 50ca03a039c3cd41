WITH $loaded, $visits, $kpi_view
SELECT clinic_name, date_trunc('month', appointment_date)::DATE AS month_start,
    sum(appt_count)::BIGINT AS appt_count, sum(no_show_count)::BIGINT AS no_show_count,
    sum(no_show_count) / sum(appt_count) AS no_show_rate,
    sum(100 * no_show_rate_pct)::BIGINT / (100 * count(*)) AS mean_no_show_pct
FROM kpi_view
GROUP BY ALL
