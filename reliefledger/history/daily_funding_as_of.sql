WITH standings AS (
    SELECT as_of_date, state_abbreviation, project_amount
    FROM (SELECT DISTINCT received_at::DATE AS as_of_date FROM project_updates)
    JOIN ({{project_timelines}}) ON coalesce(received_at::DATE, '-infinity') <= as_of_date
    QUALIFY row_number() OVER (
        PARTITION BY as_of_date, disaster_number, pw_number ORDER BY update_id DESC NULLS LAST) = 1
)
SELECT as_of_date, state_abbreviation, count(*) AS projects, coalesce(sum(project_amount), 0) AS funding
FROM standings
GROUP BY ALL
