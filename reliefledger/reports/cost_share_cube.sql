SELECT grouping(incident_type, declaration_year, damage_category_code)::INT AS rolled_up,
       incident_type, declaration_year, damage_category_code, count(*) AS projects,
       coalesce(sum(project_amount), 0) AS funding,
       coalesce(sum(federal_share_obligated), 0) AS federal_funding,
       coalesce(sum(mitigation_amount), 0) AS mitigation_funding,
       federal_funding / nullif(funding, 0) AS federal_ratio
FROM (SELECT *, year(declaration_date)::INT AS declaration_year FROM stored_projects)
GROUP BY CUBE (incident_type, declaration_year, damage_category_code)
HAVING count(*) > 0
