WITH counted AS (
    SELECT incident_type, date_trunc('month', first_obligation_date)::DATE AS month_start, pw_number, total_obligated
    FROM stored_projects
    WHERE year(first_obligation_date) BETWEEN 2000 AND 2023
),
grid AS (
    SELECT incident_type, unnest(range(DATE '2000-01-01', DATE '2024-01-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT DISTINCT incident_type FROM counted)
),
monthly AS (
    SELECT incident_type, month_start, count(pw_number) AS projects, coalesce(sum(total_obligated), 0) AS obligated
    FROM (SELECT * FROM counted UNION ALL BY NAME SELECT * FROM grid)
    GROUP BY ALL
)
SELECT *, sum(obligated) OVER (in_order ROWS 11 PRECEDING) AS trailing_year,
       obligated / nullif(greatest(lag(obligated, 12) OVER in_order, 0), 0) - 1 AS growth
FROM monthly
WINDOW in_order AS (PARTITION BY incident_type ORDER BY month_start)
