SELECT DISTINCT process_name, TIMESTAMP '2023-12-31' AS last_run_timestamp, 0::BIGINT AS last_offset,
       0::BIGINT AS records_processed, 'IDLE' AS status
FROM run_log ANTI JOIN etl_control USING (process_name)
