SELECT disaster_number, pw_number, row_number() OVER (ORDER BY disaster_number, pw_number) AS project_id
FROM stored_projects
