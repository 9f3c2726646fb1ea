SELECT state_abbreviation, damage_category_code, count(*) AS projects, avg(waited) AS mean_days,
       list(waited ORDER BY waited)[(count(*) + 1) // 2] AS median_days,
       list(waited ORDER BY waited)[(9 * count(*) + 9) // 10] AS p90_days,
       max(waited) AS max_days
FROM (SELECT *, (first_obligation_date::DATE - declaration_date::DATE)::INT AS waited FROM stored_projects)
WHERE waited >= 0
GROUP BY state_abbreviation, damage_category_code
