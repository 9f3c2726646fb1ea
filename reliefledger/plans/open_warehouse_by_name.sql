WITH projects AS (
    SELECT 2 AS loaded, * FROM stored_projects UNION ALL BY NAME SELECT 3 AS loaded, * FROM ({{upsert_project_updates}})
),
loads AS (
    SELECT loaded, count(pw_number) AS projects, count(project_amount) AS funded,
           count(DISTINCT (disaster_number, state_abbreviation)) FILTER (pw_number IS NOT NULL) AS places,
           coalesce(sum(project_amount), 0) AS funding,
           count(project_amount) FILTER (length(damage_category_descrip) > 100) = 0 AS is_accepted
    FROM (VALUES (1), (2), (3)) AS stages (loaded) LEFT JOIN projects USING (loaded)
    GROUP BY loaded
),
stages AS (SELECT *, max(if(is_accepted, loaded, NULL)) OVER (ORDER BY loaded) AS refreshed FROM loads)
SELECT s.loaded AS stage, table_name, column_count,
       CASE table_name
           WHEN 'public_assistance_projects' THEN s.projects
           WHEN 'fact_disaster_metrics' THEN f.places
           WHEN 'fact_project_samples' THEN f.funded
           ELSE row_count
       END AS row_count,
       CASE WHEN table_name LIKE 'public%' THEN s.funding WHEN table_name LIKE 'fact%' THEN f.funding END AS funding
FROM stages s JOIN loads f ON f.loaded = s.refreshed, ({{bootstrap_warehouse}})
