-- The measures per disaster and state. Reads a relation called projects. The mean is taken in whole cents.
SELECT disaster_number, state_abbreviation,
       min(declaration_date) AS declaration_date,
       count(*) AS total_projects,
       sum(project_amount)::DECIMAL(18, 2) AS total_funding,
       ((sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * nullif(count(cents), 0))))::DECIMAL(20, 0)
           * 0.01)::DECIMAL(18, 2) AS avg_project_amount,
       max(project_amount) AS max_project_amount,
       count(*) FILTER (project_size = 'Small') AS small_projects,
       count(*) FILTER (project_size = 'Medium') AS medium_projects,
       count(*) FILTER (project_size = 'Large') AS large_projects
FROM (SELECT *, (project_amount::DECIMAL(30, 2) * 100)::HUGEINT AS cents FROM projects)
GROUP BY disaster_number, state_abbreviation
