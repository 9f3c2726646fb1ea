SELECT *, project_amount > 100000 AS is_large_project FROM ({{filter_funded}})
