SELECT disaster_number, pw_number, year, month, day, quarter FROM ({{declaration_days}})
