-- Each total is compared with the sum of the totals above it, which adds up to all pairwise differences.
WITH totals AS (
    SELECT disaster_number, applicant_id, sum(project_amount) AS total
    FROM stored_projects WHERE applicant_id IS NOT NULL AND project_amount > 0 GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER downwards AS place, sum(total) OVER downwards AS down_to_here
    FROM totals
    WINDOW downwards AS (PARTITION BY disaster_number ORDER BY total DESC, applicant_id)
)
SELECT disaster_number, count(*) AS applicants, sum(total) AS funding,
       max(applicant_id) FILTER (place = 1) AS top_applicant_id,
       sum(total) FILTER (place <= 5) / funding AS top_five_share,
       sum(down_to_here - place * total) / (count(*) * funding) AS gini
FROM ranked
GROUP BY disaster_number
