WITH counts AS (
    SELECT column_name, shown, count(*) AS copies
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM stored_projects) ON COLUMNS(*) INTO NAME column_name VALUE shown)
    GROUP BY ALL
)
SELECT column_name,
       (SELECT count(*) FROM stored_projects) AS row_count,
       (SELECT count(*) FROM stored_projects) - coalesce(sum(copies), 0)::BIGINT AS nulls,
       count(shown) AS distinct_values,
       coalesce(max(copies), 0) AS top_count,
       (min(length(shown)) FILTER (column_type = 'VARCHAR'))::INT AS min_length,
       (max(length(shown)) FILTER (column_type = 'VARCHAR'))::INT AS max_length
FROM (DESCRIBE stored_projects) LEFT JOIN counts USING (column_name)
GROUP BY column_name
