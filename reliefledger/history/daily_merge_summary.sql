WITH compared AS (
    SELECT update_id, fields,
           lag(fields) OVER (PARTITION BY disaster_number, pw_number ORDER BY update_id NULLS FIRST) AS earlier
    FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (update_id, received_at))) AS fields FROM ({{project_timelines}}))
),
days AS (
    SELECT received_at::DATE AS load_date,
           count(*) AS submitted,
           count(*) - count(DISTINCT update_id) AS repeated,
           count(DISTINCT update_id) FILTER (earlier IS NULL) AS inserted,
           count(DISTINCT update_id) FILTER (earlier IS NOT NULL AND earlier IS DISTINCT FROM fields) AS changed,
           count(DISTINCT update_id) FILTER (earlier IS NOT DISTINCT FROM fields) AS unchanged
    FROM project_updates JOIN compared USING (update_id)
    GROUP BY ALL
)
SELECT *, ((SELECT count(*) FROM stored_projects) + sum(inserted) OVER (ORDER BY load_date))::BIGINT AS table_rows
FROM days
