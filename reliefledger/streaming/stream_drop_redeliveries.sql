-- Lists only the revisions. Which delivery stands for each depends on the batches.
SELECT DISTINCT disaster_number, pw_number, hash_value, last_refresh FROM project_updates
