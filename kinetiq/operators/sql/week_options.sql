-- The weeks offered on the body, training and sleep pages.
SELECT DISTINCT 'body' AS page, Week FROM ({{body_metrics}})
UNION ALL
SELECT DISTINCT 'training' AS page, Week FROM ({{training_metrics}})
UNION ALL
SELECT DISTINCT 'sleep' AS page, Week FROM ({{weekly_sleep}})
