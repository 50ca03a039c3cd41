WITH $all_delivered, $visits, $detail_view
SELECT * FROM detail_view
