SELECT disaster_number, pw_number, date_key FROM ({{declaration_days}})
