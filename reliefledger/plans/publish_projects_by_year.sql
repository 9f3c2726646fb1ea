SELECT year(declaration_date)::INT AS declaration_year, state_abbreviation, count(*) AS projects,
       min(disaster_number) AS min_disaster, max(disaster_number) AS max_disaster, sum(project_amount) AS funding
FROM stored_projects
GROUP BY ALL
