-- Training volume after nights of each quality, relative to the member's mean session.
WITH shares AS (
    SELECT *, CASE WHEN AverageReps > 15 THEN 0.63::DOUBLE - 0.025::DOUBLE * (FLOOR(AverageReps) - 15)
                   ELSE LIST_EXTRACT([1.00, 0.95, 0.93, 0.90, 0.87, 0.85, 0.83, 0.80, 0.77, 0.75, 0.73, 0.70, 0.68,
                                      0.65, 0.63]::DOUBLE[], CAST(FLOOR(AverageReps) AS BIGINT)) END AS share
    FROM ({{rep_averages}}) WHERE Date IS NOT NULL
),
sessions AS (
    SELECT UserID, Date,
           SUM(CASE WHEN AverageReps = 0 THEN 0
                    ELSE CASE WHEN Weight = 0 THEN 1 ELSE CAST(Weight AS DOUBLE) END * AverageReps * Sets * share END) AS volume
    FROM shares GROUP BY UserID, Date
),
scores AS (SELECT UserID, CalendarDate, AVG(OverallSleepScore) AS score FROM ({{sleep_metrics}}) GROUP BY UserID, CalendarDate),
joined AS (
    SELECT s.UserID, s.volume, n.score FROM sessions s JOIN scores n ON n.UserID = s.UserID AND n.CalendarDate = s.Date
    WHERE s.volume IS NOT NULL AND n.score IS NOT NULL
),
usual AS (SELECT UserID, AVG(volume) AS usual FROM joined GROUP BY UserID HAVING AVG(volume) > 0)
SELECT CASE WHEN j.score >= 85 THEN 'Excellent'
            WHEN j.score >= 70 THEN 'Good'
            WHEN j.score >= 55 THEN 'Decent'
            WHEN j.score >= 40 THEN 'Poor'
            ELSE 'Very Poor' END AS SleepQualityRating, COUNT(*) AS sessions, COUNT(DISTINCT j.UserID) AS members,
       AVG(j.volume / u.usual) AS relative_volume
FROM joined j JOIN usual u ON u.UserID = j.UserID
GROUP BY 1
