SELECT (SELECT count(*) FROM stored_projects) AS stored_rows, count(*) AS merged_rows FROM ({{upsert_project_updates}})
