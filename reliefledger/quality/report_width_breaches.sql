WITH merged AS ({{upsert_project_updates}}),
locations AS ({{seed_dim_location}}),
metrics AS (SELECT DISTINCT disaster_number, state_abbreviation FROM merged),
samples AS (
    SELECT state_abbreviation, damage_category_descrip AS damage_category, project_size,
           if(project_amount < 10000, 'Small', if(project_amount < 100000, 'Medium', 'Large')) AS amount_category
    FROM merged WHERE project_amount IS NOT NULL
),
-- The outer joins give an empty table one row of nulls.
cells AS (
    SELECT 'public_assistance_projects' AS table_name, unnest([
        {'name': 'incident_type', 'width': 100, 'size': length(incident_type)},
        {'name': 'pw_number', 'width': 50, 'size': length(pw_number)},
        {'name': 'application_title', 'width': 500, 'size': length(application_title)},
        {'name': 'applicant_id', 'width': 50, 'size': length(applicant_id)},
        {'name': 'damage_category_code', 'width': 10, 'size': length(damage_category_code)},
        {'name': 'damage_category_descrip', 'width': 255, 'size': length(damage_category_descrip)},
        {'name': 'project_status', 'width': 50, 'size': length(project_status)},
        {'name': 'project_process_step', 'width': 100, 'size': length(project_process_step)},
        {'name': 'project_size', 'width': 50, 'size': length(project_size)},
        {'name': 'county', 'width': 100, 'size': length(county)},
        {'name': 'county_code', 'width': 10, 'size': length(county_code)},
        {'name': 'state_abbreviation', 'width': 10, 'size': length(state_abbreviation)},
        {'name': 'state_number_code', 'width': 10, 'size': length(state_number_code)},
        {'name': 'gm_project_id', 'width': 50, 'size': length(gm_project_id)},
        {'name': 'gm_applicant_id', 'width': 50, 'size': length(gm_applicant_id)},
        {'name': 'hash_value', 'width': 64, 'size': length(hash_value)}
    ]) AS cell
    FROM (SELECT 1) LEFT JOIN merged ON true
    UNION ALL
    SELECT 'dim_location' AS table_name, unnest([
        {'name': 'state', 'width': 20, 'size': length(state)},
        {'name': 'country_name', 'width': 100, 'size': length(country_name)},
        {'name': 'region', 'width': 50, 'size': length(region)},
        {'name': 'division', 'width': 50, 'size': length(division)}
    ]) AS cell
    FROM (SELECT 1) LEFT JOIN locations ON true
    UNION ALL
    SELECT 'fact_disaster_metrics' AS table_name, unnest([
        {'name': 'state_abbreviation', 'width': 10, 'size': length(state_abbreviation)}
    ]) AS cell
    FROM (SELECT 1) LEFT JOIN metrics ON true
    UNION ALL
    SELECT 'fact_project_samples' AS table_name, unnest([
        {'name': 'state_abbreviation', 'width': 10, 'size': length(state_abbreviation)},
        {'name': 'damage_category', 'width': 100, 'size': length(damage_category)},
        {'name': 'project_size', 'width': 50, 'size': length(project_size)},
        {'name': 'amount_category', 'width': 20, 'size': length(amount_category)}
    ]) AS cell
    FROM (SELECT 1) LEFT JOIN samples ON true
)
SELECT table_name, cell.name AS column_name, cell.width AS width, count(cell.size) AS checked,
       count(*) FILTER (cell.size > cell.width) AS breaches, max(cell.size)::INTEGER AS longest
FROM cells
GROUP BY ALL
