WITH $loaded, $visits,
cells AS (
    SELECT day_name, isodow(appointment_date)::INTEGER AS sort_position, hour_bucket,
        count_if(outcome = 'noshow') / count(*) AS rate
    FROM detail_visits
    GROUP BY ALL
)
SELECT day_name, sort_position,
    max(rate) FILTER (hour_bucket = '8-10') AS rate_8_10,
    max(rate) FILTER (hour_bucket = '10-12') AS rate_10_12,
    max(rate) FILTER (hour_bucket = '12-2') AS rate_12_2,
    max(rate) FILTER (hour_bucket = '2-4') AS rate_2_4,
    max(rate) FILTER (hour_bucket = '4-6') AS rate_4_6
FROM cells
GROUP BY ALL
