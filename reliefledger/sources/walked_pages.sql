-- The offsets that each run steps through, one by one. Reads a relation called page_sizes.
WITH RECURSIVE steps(run_id, page_offset) AS (
    SELECT DISTINCT run_id, 0::BIGINT FROM page_sizes
    UNION ALL
    SELECT run_id, page_offset + 100
    FROM steps JOIN page_sizes USING (run_id, page_offset)
    WHERE problem IS NULL AND size >= 100
)
SELECT run_id, page_offset, page_id, size,
       coalesce(problem IS NULL AND size > 0, false) AS is_read,
       CASE WHEN page_id IS NULL THEN 'missing'
            WHEN problem IS NOT NULL THEN problem
            WHEN size = 0 THEN 'empty'
            WHEN size < 100 THEN 'short'
       END AS end_reason
FROM steps LEFT JOIN page_sizes USING (run_id, page_offset)
