SELECT * FROM project_updates
QUALIFY row_number() OVER (PARTITION BY disaster_number, pw_number ORDER BY update_id DESC) = 1
