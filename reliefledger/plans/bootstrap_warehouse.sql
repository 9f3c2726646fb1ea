SELECT 'public_assistance_projects' AS table_name, 27 AS column_count, 0::BIGINT AS row_count
UNION ALL SELECT 'fact_disaster_metrics', 12, 0
UNION ALL SELECT 'fact_project_samples', 10, 0
UNION ALL SELECT 'dim_location', 5, count(DISTINCT (state, country_name)) FROM location_list
UNION ALL SELECT 'dim_date', 11, DATE '2026-01-01' - DATE '2000-01-01' + 1
UNION ALL SELECT 'etl_control', 6, 1
