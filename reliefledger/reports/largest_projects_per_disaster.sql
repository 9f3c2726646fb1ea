SELECT disaster_number,
       (row_number() OVER (PARTITION BY disaster_number ORDER BY project_amount DESC, pw_number))::INT AS place,
       pw_number, application_title, applicant_id, state_abbreviation, project_amount
FROM stored_projects
WHERE project_amount IS NOT NULL
QUALIFY place <= 10
