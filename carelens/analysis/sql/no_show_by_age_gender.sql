WITH $loaded, $visits,
aged AS (
    SELECT patient_id, outcome, lower(rtrim(gender, ' ')) AS gender,
        year(appointment_date) - year(dob)
            - (strftime(appointment_date, '%m%d') < strftime(dob, '%m%d'))::INTEGER AS age
    FROM detail_visits
)
SELECT
    CASE
        WHEN age BETWEEN 0 AND 17 THEN '0-17'
        WHEN age BETWEEN 18 AND 34 THEN '18-34'
        WHEN age BETWEEN 35 AND 49 THEN '35-49'
        WHEN age BETWEEN 50 AND 64 THEN '50-64'
        WHEN age BETWEEN 65 AND 120 THEN '65+'
        ELSE 'unknown'
    END AS age_band,
    gender, count(DISTINCT patient_id) AS patient_count, count(*) AS appt_count,
    count(*) FILTER (outcome = 'noshow') AS no_show_count, no_show_count / appt_count AS no_show_rate
FROM aged
GROUP BY age_band, gender
