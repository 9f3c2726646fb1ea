-- The measures per disaster and state once the updates are merged in.
WITH projects AS ({{upsert_project_updates}})
SELECT * FROM ({{metrics_of_projects}})
