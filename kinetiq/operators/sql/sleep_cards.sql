-- Weekly sleep score written with four decimals, rounded half up from its shortest decimal form, rounded half up, and its rating.
SELECT UserID, Week, CAST(ROUND(CAST(CAST(AvgSleepScore AS VARCHAR) AS DECIMAL(38,20)), 4) AS DECIMAL(38,4))::VARCHAR AS AvgSleepScore,
       SleepQualityRating
FROM ({{weekly_sleep}})
