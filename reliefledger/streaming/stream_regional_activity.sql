SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, coalesce(region, 'Unknown') AS region,
       count(*) AS updates, count(*) FILTER (project_amount > 100000) AS large_updates,
       max(project_amount) AS max_amount
FROM (SELECT DISTINCT *, (received_at::DATE - unnest(range(7))::INT)::TIMESTAMP AS window_start FROM project_updates)
LEFT JOIN ({{state_places}}) USING (state_abbreviation)
GROUP BY ALL
