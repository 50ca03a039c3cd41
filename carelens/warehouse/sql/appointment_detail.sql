WITH $loaded, $visits, $detail_view
SELECT * FROM detail_view
