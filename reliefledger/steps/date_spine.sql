SELECT state_abbreviation,
       unnest(generate_series(min(declaration_date)::DATE, max(declaration_date)::DATE, INTERVAL 1 DAY))::DATE
           AS full_date
FROM stored_projects
GROUP BY state_abbreviation
