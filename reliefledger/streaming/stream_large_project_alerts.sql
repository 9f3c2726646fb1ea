SELECT disaster_number, pw_number, kept.project_amount AS stored_amount, update_id, received_at,
       sent.project_amount AS alert_amount, peak_amount
FROM (
    SELECT *, max(project_amount) OVER (PARTITION BY disaster_number, pw_number) AS peak_amount FROM project_updates
) AS sent
LEFT JOIN stored_projects AS kept USING (disaster_number, pw_number)
WHERE sent.project_amount > 100000 AND coalesce(kept.project_amount, 0) <= 100000
QUALIFY row_number() OVER (PARTITION BY disaster_number, pw_number ORDER BY update_id) = 1
