WITH $loaded, $visits,
by_patient AS (
    SELECT count(*) AS visits, count(*) FILTER (outcome = 'noshow') AS missed,
        list_max(map_values(histogram(provider_id)))::BIGINT AS with_usual
    FROM kpi_visits
    GROUP BY patient_id
    HAVING visits >= 3
)
SELECT ['0-24', '25-49', '50-74', '75-99', '100'][4 * with_usual // visits + 1] AS continuity_band,
    count(*) AS patient_count, sum(visits)::BIGINT AS appt_count, sum(missed)::BIGINT AS no_show_count,
    sum(missed) / sum(visits) AS no_show_rate, avg(missed / visits) AS mean_no_show_rate
FROM by_patient
GROUP BY ALL
