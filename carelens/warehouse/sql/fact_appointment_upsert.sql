WITH $appointments_delivered, $visits, $facts
SELECT * FROM facts
