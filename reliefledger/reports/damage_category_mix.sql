SELECT disaster_number, damage_category_descrip AS damage_category,
       count(*) AS projects, sum(project_amount) AS funding,
       sum(if(amount_category = 'Small', project_amount, 0)) AS small_funding,
       sum(if(amount_category = 'Medium', project_amount, 0)) AS medium_funding,
       sum(if(amount_category = 'Large', project_amount, 0)) AS large_funding,
       funding / nullif(sum(funding) OVER (PARTITION BY disaster_number), 0) AS share_of_disaster
FROM ({{banded_projects}})
GROUP BY disaster_number, damage_category_descrip
