WITH texts AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM project_updates) ON COLUMNS(*) INTO NAME column_name VALUE shown
)
SELECT column_name || '_too_long' AS rule, count(*) FILTER (length(shown) > width) AS violations
FROM ({{feed_fields}}) LEFT JOIN texts USING (column_name)
WHERE width IS NOT NULL
GROUP BY column_name
UNION ALL SELECT 'null_disaster_number', count(*) - count(disaster_number) FROM project_updates
UNION ALL SELECT 'null_pw_number', count(*) - count(pw_number) FROM project_updates
UNION ALL SELECT 'repeated_key', count(*) - count(DISTINCT (disaster_number, pw_number)) FROM project_updates
