WITH steps AS (
    SELECT disaster_number, pw_number, lag(project_status) OVER in_order AS from_status, project_status AS to_status,
           project_amount::DECIMAL(30, 2) - lag(project_amount) OVER in_order AS difference
    FROM ({{project_timelines}})
    WHERE project_status IS NOT NULL
    WINDOW in_order AS (PARTITION BY disaster_number, pw_number ORDER BY update_id NULLS FIRST)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT (disaster_number, pw_number)) AS projects,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share, coalesce(sum(difference), 0) AS amount_change
FROM steps
WHERE from_status <> to_status
GROUP BY from_status, to_status
