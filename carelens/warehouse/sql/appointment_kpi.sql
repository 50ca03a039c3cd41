WITH $loaded, $visits, $kpi_view
SELECT * FROM kpi_view
