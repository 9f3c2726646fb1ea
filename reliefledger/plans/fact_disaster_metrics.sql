-- Leaves out fact_key, which can be any unique positive number.
WITH projects AS (SELECT * FROM stored_projects)
SELECT *, TIMESTAMP '2024-01-01' AS last_updated FROM ({{metrics_of_projects}})
