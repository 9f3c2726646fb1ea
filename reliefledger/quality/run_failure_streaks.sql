WITH entries AS (
    SELECT *, count(*) FILTER (outcome = 'COMPLETED') OVER in_order AS successes,
           lead(ended_at) OVER in_order AS next_end
    FROM run_log
    WHERE outcome IN ('COMPLETED', 'FAILED')
    WINDOW in_order AS (PARTITION BY process_name ORDER BY entry_id)
)
SELECT process_name, min(entry_id) AS first_entry_id, first(ended_at ORDER BY entry_id) AS failed_at,
       count(*) AS failures, last(next_end ORDER BY entry_id) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(failed_at)) // 1000000 AS outage_seconds
FROM entries
WHERE outcome = 'FAILED'
GROUP BY process_name, successes
