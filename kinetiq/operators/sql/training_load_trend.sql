-- Weekly training volume per member and its change from the previous training week.
WITH w AS (
    SELECT UserID, Week, SUM(EVS) AS total_evs, AVG(WI) AS mean_wi, CAST(SUM(Sets) AS BIGINT) AS sets,
           COUNT(DISTINCT Date) AS sessions
    FROM ({{training_metrics}}) GROUP BY UserID, Week
)
SELECT UserID, Week, total_evs, mean_wi, sets, sessions,
       COALESCE(total_evs - LAG(total_evs) OVER (PARTITION BY UserID ORDER BY Week), 0.0) AS evs_change
FROM w
