SELECT * EXCLUDE (received_at)
FROM project_updates ANTI JOIN stored_projects USING (disaster_number, pw_number)
QUALIFY row_number() OVER (PARTITION BY disaster_number, pw_number ORDER BY update_id) = 1
