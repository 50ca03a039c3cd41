WITH $loaded, $visits, $kpi_view, $weeks, $sheets
SELECT * FROM sheets
