WITH $loaded, $visits, $facts
SELECT * FROM facts
