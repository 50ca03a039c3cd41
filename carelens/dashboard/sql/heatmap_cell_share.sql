WITH $loaded, $visits,
cells AS (SELECT day_name, hour_bucket, count(*) AS appt_count FROM detail_visits GROUP BY ALL),
days AS (SELECT day_name, count(*) AS day_count FROM detail_visits GROUP BY ALL)
SELECT *, appt_count / day_count AS cell_share
FROM cells JOIN days USING (day_name)
