WITH record_texts AS ({{page_record_texts}}),
page_sizes AS (
    SELECT page_id, run_id, page_offset, len(records) AS size,
           if(page_id IN (SELECT page_id FROM ({{cleaned_records}}) WHERE NOT is_valid), 'invalid_record', problem)
               AS problem
    FROM ({{opened_pages}})
),
walk AS ({{walked_pages}}),
projects AS ({{load_projects_from_pages}}),
control AS (SELECT * FROM etl_control WHERE process_name = 'public_assistance_etl')
SELECT (SELECT coalesce(sum(size), 0)::BIGINT FROM walk WHERE is_read) AS records_loaded,
       (SELECT count(*) FROM walk WHERE end_reason NOT IN ('empty', 'short')) AS stopped_runs,
       project_rows,
       if(violations = 0, metrics_rows, 0) AS metrics_rows,
       if(violations = 0, sample_rows, 0) AS sample_rows,
       if(violations = 0, total_funding, 0) AS total_funding,
       if(violations = 0, 'COMPLETED', 'FAILED') AS status,
       CASE WHEN NOT EXISTS (SELECT * FROM control) THEN 0
            WHEN violations = 0 THEN project_rows
            ELSE (SELECT records_processed FROM control)
       END AS records_processed
FROM ({{fact_sizes}})
