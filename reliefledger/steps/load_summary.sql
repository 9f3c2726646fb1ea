WITH projects AS ({{upsert_project_updates}})
SELECT (SELECT count(*) FROM project_updates) AS submitted, metrics_rows, sample_rows FROM ({{fact_sizes}})
