WITH titled AS (
    SELECT *,
           trim(regexp_replace(translate(application_title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                               '[ \t\r\n]+', ' ', 'g'), ' ') AS title
    FROM stored_projects
)
SELECT disaster_number, pw_number, applicant_id, project_amount,
       min(pw_number) OVER claim AS first_pw_number, count(*) OVER claim AS group_size,
       pw_number <> min(pw_number) OVER claim AS is_extra
FROM titled
WHERE applicant_id IS NOT NULL AND title <> '' AND project_amount > 0
WINDOW claim AS (PARTITION BY disaster_number, applicant_id, title, project_amount)
QUALIFY group_size > 1
