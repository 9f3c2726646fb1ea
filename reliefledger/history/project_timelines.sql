-- Stored rows, whose update_id is null, and distinct updates.
SELECT * EXCLUDE (created_at, updated_at) FROM stored_projects
UNION ALL BY NAME
SELECT DISTINCT * FROM project_updates
