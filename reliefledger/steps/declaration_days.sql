-- Each project with the calendar's columns for its declaration.
WITH days AS (SELECT disaster_number, pw_number, declaration_date::DATE AS full_date FROM stored_projects)
{{day_attributes}}
