WITH $loaded, $visits, $weeks,
rates AS (
    SELECT year(appointment_date)::INTEGER AS cal_year, week_number, count(*) AS appt_count,
        count(*) FILTER (outcome = 'noshow') AS no_show_count, no_show_count / appt_count AS no_show_rate
    FROM weekly_visits
    GROUP BY cal_year, week_number
)
SELECT rates.*, earlier.no_show_rate AS prior_year_rate
FROM rates
LEFT JOIN rates AS earlier ON earlier.week_number = rates.week_number AND earlier.cal_year = rates.cal_year - 1
