WITH openings AS (
    SELECT * FROM ({{project_timelines}})
    QUALIFY (project_amount, project_status, state_abbreviation) IS DISTINCT FROM
        lag((project_amount, project_status, state_abbreviation))
            OVER (PARTITION BY disaster_number, pw_number ORDER BY update_id NULLS FIRST)
)
SELECT disaster_number, pw_number, (row_number() OVER in_order)::INT AS version_no,
       project_amount, project_status, state_abbreviation,
       received_at AS valid_from, lead(received_at) OVER in_order AS valid_to,
       lead(update_id) OVER in_order IS NULL AS is_current
FROM openings
WINDOW in_order AS (PARTITION BY disaster_number, pw_number ORDER BY update_id NULLS FIRST)
