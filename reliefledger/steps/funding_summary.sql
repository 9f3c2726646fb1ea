SELECT * EXCLUDE (small_projects, medium_projects, large_projects, last_updated) FROM ({{fact_disaster_metrics}})
