WITH refreshes AS (
    SELECT 1 AS refresh_no, * FROM (WITH projects AS (SELECT * FROM stored_projects) {{fact_sizes}})
    UNION ALL
    SELECT 2, * FROM (WITH projects AS ({{upsert_project_updates}}) {{fact_sizes}})
),
candidates AS (
    SELECT *, 'fact_disaster_metrics' AS table_name, metrics_rows AS candidate_rows FROM refreshes
    UNION ALL
    SELECT *, 'fact_project_samples', sample_rows FROM refreshes
)
SELECT refresh_no, table_name, candidate_rows, violations, violations = 0 AS published,
       coalesce(arg_max(candidate_rows, refresh_no) FILTER (violations = 0) OVER so_far, 0) AS visible_rows,
       coalesce(arg_max(total_funding, refresh_no) FILTER (violations = 0) OVER so_far, 0) AS visible_funding
FROM candidates
WINDOW so_far AS (PARTITION BY table_name ORDER BY refresh_no)
