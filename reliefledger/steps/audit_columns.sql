SELECT *, NULL::TIMESTAMP AS created_at, NULL::TIMESTAMP AS updated_at FROM project_updates
