-- Stage score, overall 25-100 score and quality rating of each night.
WITH s AS (
    SELECT c.*, n.User_name,
           CAST(c.REMSleepScore + c.DeepSleepScore + c.LightSleepScore + c.AwakeSleepScore AS DOUBLE) / 4.0
               AS StageScore
    FROM ({{sleep_scores}}) c
    JOIN ({{sleep_nights}}) n ON n.SleepID = c.SleepID AND n.UserID = c.UserID
),
o AS (
    SELECT *, CAST(3 * TotalSleepScore AS DOUBLE) + 4 * StageScore + 3 * RespirationScore AS OverallSleepScore
    FROM s
)
SELECT SleepID, UserID, User_name, CalendarDate, StageScore, OverallSleepScore,
       CASE WHEN OverallSleepScore >= 85 THEN 'Excellent'
            WHEN OverallSleepScore >= 70 THEN 'Good'
            WHEN OverallSleepScore >= 55 THEN 'Decent'
            WHEN OverallSleepScore >= 40 THEN 'Poor'
            ELSE 'Very Poor' END AS SleepQualityRating
FROM o
