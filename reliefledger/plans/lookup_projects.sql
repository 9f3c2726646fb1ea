WITH merged AS ({{upsert_project_updates}})
SELECT 'disaster' AS lookup, * FROM merged
WHERE disaster_number = (SELECT disaster_number FROM merged GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
UNION ALL
SELECT 'state', * FROM merged
WHERE state_abbreviation = (
    SELECT state_abbreviation FROM merged GROUP BY 1 ORDER BY count(state_abbreviation) DESC, 1 LIMIT 1
)
UNION ALL
SELECT 'date', * FROM merged WHERE declaration_date::DATE BETWEEN DATE '2022-10-01' AND DATE '2023-09-30'
