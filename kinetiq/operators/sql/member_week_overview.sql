-- One weekly row per member: body composition, training volume and sleep quality.
WITH v AS (
    SELECT UserID, Week, SUM(EVS) AS total_evs, COUNT(DISTINCT Date) AS sessions
    FROM ({{training_metrics}}) GROUP BY UserID, Week
)
SELECT b.UserID, b.Week, b.AverageWeight, b.BMI, b.AverageBFP, b.Average_Weight_Loss,
       v.total_evs, CAST(COALESCE(v.sessions, 0) AS BIGINT) AS sessions,
       s.AvgSleepScore, s.SleepQualityRating
FROM ({{body_metrics}}) b
LEFT JOIN v ON v.UserID = b.UserID AND v.Week = b.Week
LEFT JOIN ({{weekly_sleep}}) s ON s.UserID = b.UserID AND s.Week = b.Week
