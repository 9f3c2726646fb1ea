WITH contenders AS (
    SELECT * EXCLUDE (created_at, updated_at) FROM stored_projects
    UNION ALL BY NAME
    SELECT * EXCLUDE (received_at) FROM project_updates
    WHERE last_refresh > coalesce(
        (SELECT last_run_timestamp FROM etl_control WHERE process_name = 'public_assistance_etl'), '-infinity')
)
SELECT * EXCLUDE (update_id),
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN bool_or(update_id IS NULL) OVER project THEN 'updated'
            ELSE 'inserted'
       END AS action
FROM contenders
WINDOW project AS (PARTITION BY disaster_number, pw_number)
QUALIFY row_number() OVER (project ORDER BY last_refresh DESC NULLS LAST, update_id DESC NULLS FIRST) = 1
