WITH earlier AS (SELECT * EXCLUDE (last_updated) FROM ({{fact_disaster_metrics}})),
later AS ({{merged_metrics}})
SELECT coalesce(later.disaster_number, earlier.disaster_number) AS disaster_number,
       coalesce(later.state_abbreviation, earlier.state_abbreviation) AS state_abbreviation,
       later.* EXCLUDE (disaster_number, state_abbreviation),
       CASE WHEN earlier.total_projects IS NULL THEN 'insert'
            WHEN later.total_projects IS NULL THEN 'delete'
            WHEN earlier IS DISTINCT FROM later THEN 'update'
            ELSE 'unchanged'
       END AS change_type
FROM earlier
FULL JOIN later
  ON earlier.disaster_number = later.disaster_number
 AND earlier.state_abbreviation IS NOT DISTINCT FROM later.state_abbreviation
