SELECT row_number() OVER (ORDER BY list_pos) AS location_key, state, country_name, region, division
FROM location_list
WHERE list_pos IN (SELECT min(list_pos) FROM location_list GROUP BY state, country_name)
