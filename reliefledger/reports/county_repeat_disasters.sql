WITH strikes AS (
    SELECT state_abbreviation, county_code, min(declaration_date)::DATE AS declared, sum(project_amount) AS cost
    FROM stored_projects
    WHERE state_abbreviation IS NOT NULL AND county_code IS NOT NULL AND declaration_date IS NOT NULL
    GROUP BY state_abbreviation, county_code, disaster_number
)
SELECT state_abbreviation, county_code, count(*) AS disasters,
       min(declared) AS first_declared, max(declared) AS last_declared,
       min(gap)::INT AS shortest_gap_days, max(gap)::INT AS longest_gap_days, coalesce(sum(cost), 0) AS funding
FROM (
    SELECT *, declared - lag(declared) OVER (PARTITION BY state_abbreviation, county_code ORDER BY declared) AS gap
    FROM strikes
)
GROUP BY ALL
HAVING count(*) >= 2
