WITH days AS (
    SELECT unnest(generate_series(DATE '2024-08-24', DATE '2026-03-26', INTERVAL 1 DAY))::DATE AS cal_date
)
SELECT strftime(cal_date, '%Y%m%d')::INTEGER AS date_key, cal_date,
    year(cal_date)::INTEGER AS cal_year, month(cal_date)::INTEGER AS cal_month, monthname(cal_date) AS month_name,
    quarter(cal_date)::INTEGER AS cal_quarter, week(cal_date)::INTEGER AS week_of_year,
    week_of_year % 7 + 1 AS day_of_week, dayname(cal_date) AS day_name, isodow(cal_date)::INTEGER AS iso_day_of_week,
    (SELECT count(*) FROM appointments WHERE appointment_date = cal_date) AS raw_rows
FROM days
