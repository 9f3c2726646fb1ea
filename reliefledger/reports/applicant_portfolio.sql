WITH main AS (
    SELECT applicant_id, damage_category_code AS code FROM stored_projects WHERE damage_category_code IS NOT NULL
    GROUP BY applicant_id, damage_category_code
    QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY coalesce(sum(project_amount), 0) DESC, code) = 1
)
SELECT applicant_id, count(*) AS projects, count(DISTINCT disaster_number) AS disasters,
       count(*) FILTER (project_amount > 100000) AS large_projects,
       coalesce(sum(project_amount), 0) AS funding, coalesce(sum(federal_share_obligated), 0) AS federal_funding,
       min(declaration_date) AS first_declared, max(declaration_date) AS last_declared, max(code) AS main_category
FROM stored_projects LEFT JOIN main USING (applicant_id)
WHERE applicant_id IS NOT NULL
GROUP BY applicant_id
