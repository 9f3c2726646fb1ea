WITH pairs AS (
    SELECT disaster_number, pw_number, kept.pw_number IS NULL AS is_new,
           to_json(kept) AS old_row, to_json(sent) AS new_row,
           kept.project_amount AS old_amount, sent.project_amount AS new_amount
    FROM (SELECT * EXCLUDE (update_id, received_at) FROM ({{latest_updates}})) AS sent
    LEFT JOIN stored_projects AS kept USING (disaster_number, pw_number)
),
compared AS (
    SELECT *, [field FOR field IN json_keys(new_row) IF (old_row ->> field) IS DISTINCT FROM (new_row ->> field)]
                  AS changed
    FROM pairs
)
SELECT disaster_number, pw_number, if(is_new, 'insert', 'update') AS change_type,
       if(is_new, NULL, array_to_string(list_sort(changed), ',')) AS changed_columns, old_amount, new_amount
FROM compared
WHERE is_new OR len(changed) > 0
