WITH newest AS (
    SELECT * FROM ({{project_timelines}})
    QUALIFY row_number() OVER (
        PARTITION BY disaster_number, pw_number ORDER BY last_refresh DESC NULLS LAST, update_id DESC NULLS LAST) = 1
)
SELECT disaster_number, pw_number,
       winner.update_id AS winner_update_id, winner.last_refresh AS winner_refresh,
       winner.project_amount AS winner_amount,
       newest.update_id AS newest_update_id, newest.last_refresh AS newest_refresh,
       newest.project_amount AS newest_amount
FROM ({{latest_updates}}) AS winner JOIN newest USING (disaster_number, pw_number)
WHERE winner.last_refresh < newest.last_refresh
