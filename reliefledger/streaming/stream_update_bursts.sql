WITH gaps AS (
    SELECT *, received_at - lag(received_at) OVER (PARTITION BY disaster_number ORDER BY received_at) AS gap
    FROM (SELECT DISTINCT * FROM project_updates)
),
numbered AS (
    SELECT *,
           count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY disaster_number ORDER BY received_at) AS burst
    FROM gaps
)
SELECT disaster_number, min(received_at) AS burst_start, max(received_at) AS burst_end,
       count(*) AS updates, count(DISTINCT pw_number) AS projects
FROM numbered
GROUP BY disaster_number, burst
