SELECT disaster_number, state_abbreviation, small_projects, medium_projects, large_projects
FROM ({{fact_disaster_metrics}})
