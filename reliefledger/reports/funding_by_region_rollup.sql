WITH placed AS (
    SELECT disaster_number, project_amount, unnest([0, 1, 2, 3]) AS level,
           [coalesce(region, 'Unknown'), coalesce(division, 'Unknown'), coalesce(state_abbreviation, 'Unknown')]
               AS names
    FROM stored_projects LEFT JOIN ({{state_places}}) USING (state_abbreviation)
),
totals AS (
    SELECT level, names[:level] AS path, count(*) AS projects, count(DISTINCT disaster_number) AS disasters,
           coalesce(sum(project_amount), 0) AS funding
    FROM placed
    GROUP BY ALL
)
SELECT child.level, child.path[1] AS region, child.path[2] AS division, child.path[3] AS state,
       child.projects, child.disasters, child.funding, child.funding / nullif(parent.funding, 0) AS share_of_parent
FROM totals AS child
LEFT JOIN totals AS parent ON parent.level = child.level - 1 AND parent.path = child.path[:child.level - 1]
