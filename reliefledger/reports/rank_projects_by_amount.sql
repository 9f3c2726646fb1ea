SELECT disaster_number, pw_number, project_amount,
       rank() OVER downwards AS amount_rank,
       sum(project_amount) OVER downwards AS cumulative_funding,
       sum(project_amount) OVER downwards / sum(project_amount) OVER () AS cumulative_share
FROM stored_projects
WHERE project_amount > 0
WINDOW downwards AS (ORDER BY project_amount DESC)
