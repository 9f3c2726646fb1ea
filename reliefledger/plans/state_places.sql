-- The first location of each state code.
SELECT state AS state_abbreviation, location_key, region, division
FROM ({{seed_dim_location}})
QUALIFY location_key = min(location_key) OVER (PARTITION BY state)
