-- What a refresh of the facts would write. Reads a relation called projects.
SELECT count(*) AS project_rows,
       count(DISTINCT (disaster_number, state_abbreviation)) AS metrics_rows,
       count(project_amount) AS sample_rows,
       coalesce(sum(project_amount), 0) AS total_funding,
       count(project_amount) FILTER (length(damage_category_descrip) > 100) AS violations
FROM projects
