SELECT applicant_id, count(*) AS estimated_projects, (sum(count(*)) OVER ())::BIGINT AS total_projects
FROM stored_projects
WHERE applicant_id IS NOT NULL
GROUP BY applicant_id
QUALIFY estimated_projects * 500 > total_projects
