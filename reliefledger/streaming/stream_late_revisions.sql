SELECT last_refresh::DATE AS refresh_date, count(*) AS updates,
       count(*) FILTER (delay <= 2) AS on_time, count(*) FILTER (delay > 2) AS late, max(delay)::INT AS max_delay_days
FROM (SELECT DISTINCT *, received_at::DATE - last_refresh::DATE AS delay FROM project_updates)
GROUP BY ALL
