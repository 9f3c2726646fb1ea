SELECT project_size, amount_category, count(*) AS projects,
       min(project_amount) AS min_amount, max(project_amount) AS max_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY project_size) AS share_of_label,
       project_size IS NOT DISTINCT FROM amount_category AS agrees
FROM ({{banded_projects}})
GROUP BY project_size, amount_category
