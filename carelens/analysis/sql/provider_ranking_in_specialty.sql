WITH $loaded, $visits,
by_provider AS (
    SELECT specialty, provider_id, provider_name, count(*) AS appt_count,
        count(*) FILTER (outcome = 'noshow') AS no_show_count, no_show_count / appt_count AS no_show_rate
    FROM kpi_visits
    WHERE active_flag
    GROUP BY specialty, provider_id, provider_name
    HAVING appt_count >= 30
),
by_specialty AS (
    SELECT specialty, count_if(outcome = 'noshow') / count(*) AS specialty_rate FROM kpi_visits GROUP BY ALL
)
SELECT specialty,
    (row_number() OVER (PARTITION BY specialty ORDER BY no_show_rate DESC, appt_count DESC, provider_id))::INTEGER
        AS rate_rank,
    provider_id, provider_name, appt_count, no_show_count, no_show_rate, specialty_rate
FROM by_provider JOIN by_specialty USING (specialty)
QUALIFY rate_rank <= 10
