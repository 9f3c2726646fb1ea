WITH monthly AS (
    SELECT disaster_number, date_diff('month', started, first_obligation_date)::INT AS months_after,
           count(*) AS projects, coalesce(sum(total_obligated), 0) AS obligated
    FROM (SELECT *, min(declaration_date) OVER (PARTITION BY disaster_number) AS started FROM stored_projects)
    WHERE started IS NOT NULL AND first_obligation_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(obligated) OVER (PARTITION BY disaster_number ORDER BY months_after) AS cumulative_obligated,
       cumulative_obligated / nullif(sum(obligated) OVER (PARTITION BY disaster_number), 0) AS cumulative_share
FROM monthly
