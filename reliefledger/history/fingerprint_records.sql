-- Leaves out the fingerprint, whose JSON spelling is Spark's, and groups by the fields themselves.
SELECT update_id, disaster_number, pw_number,
       min(update_id) OVER alike AS first_update_id, count(*) OVER alike AS deliveries
FROM (
    SELECT DISTINCT update_id, disaster_number, pw_number,
           struct_pack(*COLUMNS(* EXCLUDE (update_id, received_at))) AS fields
    FROM project_updates
)
WINDOW alike AS (PARTITION BY fields)
