SELECT disaster_number, pw_number, project_amount FROM ({{banded_projects}})
