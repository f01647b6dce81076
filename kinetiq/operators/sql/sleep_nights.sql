-- Nights of known members, REM defaulted to 0, with total sleep time in hours.
SELECT s.SleepID, s.UserID, m.FirstName || ' ' || m.LastName AS User_name, s.CalendarDate,
       s.SleepStartTimestampGMT, s.SleepEndTimestampGMT, s.LowestRespiration, s.HighestRespiration,
       s.AverageRespiration, s.AwakeSleepSeconds, s.DeepSleepSeconds, s.LightSleepSeconds,
       COALESCE(s.RemSleepSeconds, 0) AS RemSleepSeconds,
       CAST(CAST(s.AwakeSleepSeconds AS BIGINT) + s.DeepSleepSeconds + s.LightSleepSeconds
            + COALESCE(s.RemSleepSeconds, 0) AS DOUBLE) / 3600.0 AS total_sleep_time_hours
FROM sleep_records s
JOIN members m ON m.UserID = s.UserID
