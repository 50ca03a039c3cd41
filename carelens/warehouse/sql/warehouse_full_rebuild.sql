WITH $loaded, $visits, $kpi_view,
sources AS (
    SELECT 'clinics' AS object_name, count(*) AS row_count FROM clinics
    UNION ALL SELECT 'providers', count(*) FROM providers
    UNION ALL SELECT 'appointment_types', count(*) FROM appointment_types
    UNION ALL SELECT 'patients', count(*) FROM patients
    UNION ALL SELECT 'appointments', count(*) FROM appointments
)
SELECT 'raw' AS layer, * FROM sources
UNION ALL SELECT 'stg', * FROM sources
UNION ALL SELECT 'dm', 'dim_date', DATE '2026-03-26' - DATE '2024-08-24' + 1
UNION ALL SELECT 'dm', 'dim_clinic', count(*) FROM clinics
UNION ALL SELECT 'dm', 'dim_provider', count(*) FROM providers
UNION ALL SELECT 'dm', 'dim_appt_type', count(*) FROM appointment_types
UNION ALL SELECT 'dm', 'dim_patient', count(*) FROM latest_patients
UNION ALL SELECT 'dm', 'fact_appointment', count(*) FROM known_visits
UNION ALL SELECT 'dm', 'vw_appointment_kpi', count(*) FROM kpi_view
UNION ALL SELECT 'dm', 'vw_appointment_detail', count(*) FROM detail_visits
