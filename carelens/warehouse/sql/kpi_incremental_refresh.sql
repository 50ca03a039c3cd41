WITH $appointments_delivered, $visits, $kpi_view
SELECT * FROM kpi_view
