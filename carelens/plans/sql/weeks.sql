-- A week number is 1 plus the Sundays that have passed since 1 January.
weekly_visits AS (
    SELECT *,
        (1 + (dayofyear(appointment_date) - 1 + dayofweek(date_trunc('year', appointment_date))) // 7)::INTEGER
            AS week_number
    FROM kpi_visits
)
