WITH $loaded, $visits,
expectations AS (
    SELECT provider_id, outcome,
        avg((outcome = 'noshow')::INTEGER) OVER (
            PARTITION BY appt_type_id, day_name, wait_days > 0, wait_days > 7, wait_days > 30
        ) AS stratum_rate
    FROM kpi_visits
)
SELECT provider_id, count(*) AS appt_count, count(*) FILTER (outcome = 'noshow') AS no_show_count,
    sum(stratum_rate) AS expected_no_shows, no_show_count / nullif(expected_no_shows, 0) AS observed_to_expected
FROM expectations
GROUP BY provider_id
