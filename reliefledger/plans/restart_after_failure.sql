WITH earlier AS (WITH projects AS (SELECT * FROM stored_projects) {{fact_sizes}}),
later AS (WITH projects AS ({{load_projects_from_pages}}) {{fact_sizes}}),
failed AS (
    SELECT 'FAILED' AS status,
           (SELECT if(count(*) = 0, 0, max(records_processed)) FROM etl_control
            WHERE process_name = 'public_assistance_etl') AS records_processed,
           (SELECT project_rows FROM later) AS project_rows,
           metrics_rows, sample_rows, total_funding
    FROM earlier
)
SELECT 1 AS attempt, * FROM failed
UNION ALL
SELECT 2, * FROM failed WHERE (SELECT violations FROM later) > 0
UNION ALL
SELECT 2, 'COMPLETED', project_rows, project_rows, metrics_rows, sample_rows, total_funding
FROM later WHERE violations = 0
