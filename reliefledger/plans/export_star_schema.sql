SELECT disaster_number, pw_number, location_key, region, division,
       strftime(declared, '%Y%m%d')::INT AS date_key, year(declared)::INT AS year, quarter(declared)::INT AS quarter,
       project_amount, amount_category
FROM (
    SELECT *, if(declaration_date::DATE BETWEEN '2000-01-01' AND '2026-01-01', declaration_date, NULL) AS declared
    FROM ({{banded_projects}})
)
LEFT JOIN ({{state_places}}) USING (state_abbreviation)
