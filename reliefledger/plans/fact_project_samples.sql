-- Leaves out project_id, which can be any unique positive number.
SELECT disaster_number, state_abbreviation, declaration_date, project_amount,
       damage_category_descrip AS damage_category, project_size, project_amount > 100000 AS is_large_project,
       amount_category, TIMESTAMP '2024-01-01' AS last_updated
FROM ({{banded_projects}})
