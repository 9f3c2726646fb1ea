SELECT dimension, missing_value, count(*) AS projects, coalesce(sum(project_amount), 0) AS funding
FROM (
    SELECT 'dim_location' AS dimension, state_abbreviation AS missing_value, project_amount
    FROM stored_projects ANTI JOIN location_list ON state = state_abbreviation
    UNION ALL
    SELECT 'dim_date', strftime(declaration_date, '%Y-%m-%d'), project_amount
    FROM stored_projects
    WHERE (declaration_date::DATE BETWEEN '2000-01-01' AND '2026-01-01') IS NOT TRUE
)
GROUP BY ALL
