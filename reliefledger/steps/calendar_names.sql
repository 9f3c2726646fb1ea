SELECT disaster_number, pw_number, month_name, day_name FROM ({{declaration_days}})
