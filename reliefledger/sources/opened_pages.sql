-- Every page with its problem, if any, and its records as a list of JSON values.
WITH judged AS (
    SELECT *,
           CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
                WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
                WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
           END AS problem
    FROM feed_pages
)
SELECT page_id, run_id, page_offset, problem,
       json_extract(if(problem IS NULL, body, '{}'), '$.PublicAssistanceFundedProjectsDetails[*]') AS records
FROM judged
