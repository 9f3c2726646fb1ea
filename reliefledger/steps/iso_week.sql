SELECT disaster_number, pw_number, week_of_year FROM ({{declaration_days}})
