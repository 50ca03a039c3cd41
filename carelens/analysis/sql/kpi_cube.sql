WITH $loaded, $visits
SELECT grouping(v.clinic_name, v.specialty, v.appt_type_name)::INTEGER AS rollup_code,
    coalesce(v.clinic_name, '(all)') AS clinic_name, coalesce(v.specialty, '(all)') AS specialty,
    coalesce(v.appt_type_name, '(all)') AS appt_type_name,
    count(*) AS appt_count, count(DISTINCT patient_id) AS patient_count,
    count_if(outcome = 'noshow') / count(*) AS no_show_rate,
    count_if(outcome = 'canceled') / count(*) AS cancel_rate,
    count_if(outcome = 'completed') / count(*) AS utilization_rate
FROM kpi_visits AS v
GROUP BY CUBE (v.clinic_name, v.specialty, v.appt_type_name)
HAVING count(*) > 0
