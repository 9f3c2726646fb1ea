WITH waits AS (
    SELECT declaration_date::DATE AS began, coalesce(first_obligation_date::DATE, 'infinity') AS ended, project_amount
    FROM stored_projects
    WHERE ended > began
)
SELECT full_date,
       count(*) FILTER (full_date < ended) AS waiting_projects,
       coalesce(sum(project_amount) FILTER (full_date < ended), 0) AS waiting_amount,
       count(*) FILTER (full_date = began) AS entered,
       count(*) FILTER (full_date = ended) AS cleared
FROM (SELECT unnest(generate_series(DATE '2000-01-01', DATE '2024-01-01', INTERVAL 1 DAY))::DATE AS full_date)
LEFT JOIN waits ON full_date BETWEEN began AND ended
GROUP BY full_date
