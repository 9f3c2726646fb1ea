WITH compared AS (
    SELECT received_at, lag(content) OVER in_order IS NOT NULL AS has_earlier,
           content IS NOT DISTINCT FROM lag(content) OVER in_order AS same_content,
           hash_value = lag(hash_value) OVER in_order AS same_hash
    FROM (
        SELECT *, struct_pack(*COLUMNS(* EXCLUDE (update_id, received_at, hash_value, last_refresh))) AS content
        FROM ({{project_timelines}})
    )
    WINDOW in_order AS (PARTITION BY disaster_number, pw_number ORDER BY update_id NULLS FIRST)
)
SELECT received_at::DATE AS load_date, count(*) AS compared,
       count(*) FILTER (same_hash = same_content) AS hash_agrees,
       count(*) FILTER (same_hash AND NOT same_content) AS missed_changes,
       count(*) FILTER (same_content AND NOT same_hash) AS empty_revisions,
       count(*) FILTER (same_hash IS NULL) AS unhashed
FROM compared
WHERE has_earlier
GROUP BY ALL
