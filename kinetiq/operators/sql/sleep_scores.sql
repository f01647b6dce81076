-- Banded scores of each night: duration, the four stage shares and breathing-rate spread.
WITH n AS (
    SELECT *, CAST(AwakeSleepSeconds AS BIGINT) + DeepSleepSeconds + LightSleepSeconds
              + RemSleepSeconds AS S
    FROM ({{sleep_nights}})
),
r AS (
    SELECT *,
           CASE WHEN S <> 0 THEN CAST(RemSleepSeconds AS DOUBLE) / S END AS REM_ratio,
           CASE WHEN S <> 0 THEN CAST(DeepSleepSeconds AS DOUBLE) / S END AS Deep_ratio,
           CASE WHEN S <> 0 THEN CAST(LightSleepSeconds AS DOUBLE) / S END AS Light_ratio,
           CASE WHEN S <> 0 THEN CAST(AwakeSleepSeconds AS DOUBLE) / S END AS Awake_ratio,
           HighestRespiration - LowestRespiration AS spread
    FROM n
)
SELECT SleepID, UserID, CalendarDate, REM_ratio, Deep_ratio, Light_ratio, Awake_ratio,
       CASE WHEN total_sleep_time_hours < 5 THEN 2
            WHEN total_sleep_time_hours < 6 THEN 4
            WHEN total_sleep_time_hours < 7 THEN 6
            WHEN total_sleep_time_hours <= 8.5 THEN 10
            WHEN total_sleep_time_hours <= 9.5 THEN 8
            ELSE 6 END AS TotalSleepScore,
       CASE WHEN REM_ratio < 0.05 THEN 2
            WHEN REM_ratio < 0.10 THEN 4
            WHEN REM_ratio < 0.15 THEN 6
            WHEN REM_ratio < 0.20 THEN 8
            WHEN REM_ratio >= 0.26 AND REM_ratio <= 0.30 THEN 8
            WHEN REM_ratio >= 0.31 AND REM_ratio <= 0.35 THEN 6
            WHEN REM_ratio >= 0.36 AND REM_ratio <= 0.40 THEN 4
            WHEN REM_ratio > 0.40 THEN 2
            ELSE 10 END AS REMSleepScore,
       CASE WHEN Deep_ratio < 0.04 THEN 2
            WHEN Deep_ratio >= 0.04 AND Deep_ratio <= 0.06 THEN 4
            WHEN Deep_ratio >= 0.07 AND Deep_ratio <= 0.09 THEN 6
            WHEN Deep_ratio >= 0.10 AND Deep_ratio <= 0.12 THEN 8
            WHEN Deep_ratio >= 0.24 AND Deep_ratio <= 0.29 THEN 8
            WHEN Deep_ratio >= 0.30 AND Deep_ratio <= 0.34 THEN 6
            WHEN Deep_ratio >= 0.35 AND Deep_ratio <= 0.39 THEN 4
            WHEN Deep_ratio > 0.40 THEN 2
            ELSE 10 END AS DeepSleepScore,
       CASE WHEN Light_ratio < 0.35 OR Light_ratio > 0.65 THEN 5 ELSE 10 END AS LightSleepScore,
       CASE WHEN Awake_ratio <= 0.10 THEN 10
            WHEN Awake_ratio <= 0.15 THEN 9
            WHEN Awake_ratio <= 0.20 THEN 8
            WHEN Awake_ratio <= 0.25 THEN 7
            WHEN Awake_ratio <= 0.30 THEN 6
            WHEN Awake_ratio <= 0.35 THEN 5
            WHEN Awake_ratio <= 0.40 THEN 4
            WHEN Awake_ratio <= 0.45 THEN 3
            WHEN Awake_ratio <= 0.50 THEN 2
            ELSE 1 END AS AwakeSleepScore,
       CASE WHEN spread <= 4 THEN 10
            WHEN spread <= 6 THEN 8
            WHEN spread <= 8 THEN 6
            ELSE 3 END AS RespirationScore
FROM r
