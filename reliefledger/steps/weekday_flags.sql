SELECT disaster_number, pw_number, day_of_week, is_weekend FROM ({{declaration_days}})
