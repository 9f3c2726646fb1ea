WITH turns AS (
    SELECT *, 0 AS turn, true AS is_whole FROM stored_projects
    UNION ALL BY NAME
    SELECT *, row_number() OVER (ORDER BY page_id, position) AS turn FROM ({{loaded_page_records}})
)
SELECT {{last_supplied_fields}}
FROM turns
GROUP BY disaster_number, pw_number
