-- Leaves out control_id, which for a new process can be any unused number.
WITH entries AS (
    SELECT *,
           row_number() OVER (PARTITION BY process_name ORDER BY entry_id) = 1
               AND process_name NOT IN (SELECT process_name FROM etl_control) AS inserts
    FROM run_log
    WHERE outcome IN ('COMPLETED', 'FAILED')
),
writes AS (
    SELECT process_name, NULL AS entry_id, last_run_timestamp, last_offset, records_processed, status, true AS counts
    FROM etl_control
    UNION ALL
    SELECT process_name, entry_id, ended_at, 0, if(inserts, 0, table_rows), outcome, inserts OR outcome = 'COMPLETED'
    FROM entries
)
SELECT process_name,
       last(last_run_timestamp ORDER BY entry_id NULLS FIRST) AS last_run_timestamp,
       first(last_offset ORDER BY entry_id NULLS FIRST) AS last_offset,
       last(records_processed ORDER BY entry_id NULLS FIRST) FILTER (counts) AS records_processed,
       last(status ORDER BY entry_id NULLS FIRST) AS status
FROM writes
GROUP BY process_name
