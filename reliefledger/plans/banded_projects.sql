-- The projects that have an amount, with its band.
SELECT *,
       CASE WHEN project_amount >= 100000 THEN 'Large' WHEN project_amount >= 10000 THEN 'Medium' ELSE 'Small' END
           AS amount_category
FROM stored_projects
WHERE project_amount IS NOT NULL
