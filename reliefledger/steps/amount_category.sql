SELECT disaster_number, pw_number, project_amount, amount_category FROM ({{banded_projects}})
