WITH supplied AS (
    SELECT disaster_number, pw_number, project_status, project_amount, federal_share_obligated, total_obligated
    FROM ({{latest_updates}})
)
SELECT * FROM stored_projects ANTI JOIN supplied USING (disaster_number, pw_number)
UNION ALL BY NAME
SELECT *
FROM (SELECT * EXCLUDE (project_status, project_amount, federal_share_obligated, total_obligated) FROM stored_projects)
JOIN supplied USING (disaster_number, pw_number)
UNION ALL BY NAME
SELECT *, TIMESTAMP '2024-01-01' AS created_at, TIMESTAMP '2024-01-01' AS updated_at
FROM supplied ANTI JOIN stored_projects USING (disaster_number, pw_number)
