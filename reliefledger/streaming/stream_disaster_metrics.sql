SELECT * FROM ({{merged_metrics}})
