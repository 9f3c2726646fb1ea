SELECT entry_id, ended_at - INTERVAL 1 DAY AS seeded_last_run, (ended_at + INTERVAL 2 YEAR)::DATE AS calendar_end
FROM run_log
