SELECT state_abbreviation,
       (row_number() OVER (PARTITION BY state_abbreviation ORDER BY funding DESC, disaster_number))::INT AS place,
       disaster_number, projects, funding,
       funding / nullif(sum(funding) OVER (PARTITION BY state_abbreviation), 0) AS share_of_state
FROM (
    SELECT state_abbreviation, disaster_number, count(*) AS projects, sum(project_amount) AS funding
    FROM stored_projects WHERE project_amount IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 5
