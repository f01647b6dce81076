-- Mean overall sleep score per member and the programme week of same-day weigh-ins.
WITH a AS (
    SELECT m.UserID, m.User_name, w.Week,
           SUM(m.OverallSleepScore) / COUNT(m.OverallSleepScore) AS AvgSleepScore
    FROM ({{sleep_metrics}}) m
    JOIN weigh_ins w ON w.UserID = m.UserID AND w.Date = m.CalendarDate
    GROUP BY m.UserID, m.User_name, w.Week
)
SELECT UserID, User_name, Week, AvgSleepScore,
       CASE WHEN AvgSleepScore >= 85 THEN 'Excellent'
            WHEN AvgSleepScore >= 70 THEN 'Good'
            WHEN AvgSleepScore >= 55 THEN 'Decent'
            WHEN AvgSleepScore >= 40 THEN 'Poor'
            ELSE 'Very Poor' END AS SleepQualityRating
FROM a
