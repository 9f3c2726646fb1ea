SELECT * EXCLUDE (update_id, received_at)
FROM (SELECT * FROM stored_projects UNION ALL BY NAME SELECT * FROM project_updates)
QUALIFY row_number() OVER (PARTITION BY disaster_number, pw_number ORDER BY update_id DESC NULLS LAST) = 1
