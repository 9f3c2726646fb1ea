SELECT * FROM (
    SELECT disaster_number, pw_number, incident_type, damage_category_code, project_amount,
           quantile_disc(project_amount, 0.25) OVER kind AS lower_quartile,
           quantile_disc(project_amount, 0.75) OVER kind AS upper_quartile,
           count(*) OVER kind AS peers
    FROM stored_projects
    WHERE project_amount > 0
    WINDOW kind AS (PARTITION BY incident_type, damage_category_code)
)
WHERE peers >= 20 AND project_amount > upper_quartile + 3 * (upper_quartile::DECIMAL(30, 2) - lower_quartile)
