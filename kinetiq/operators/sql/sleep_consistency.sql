-- Nights, mean and spread of sleep hours, and spread of bedtime around its circular mean per member-week.
WITH nights AS (
    SELECT n.UserID, w.Week, n.total_sleep_time_hours AS hours,
           hour(n.SleepStartTimestampGMT) * 60 + minute(n.SleepStartTimestampGMT) AS m
    FROM ({{sleep_nights}}) n
    JOIN (SELECT DISTINCT UserID, Date, Week FROM weigh_ins) w ON w.UserID = n.UserID AND w.Date = n.CalendarDate
), centred AS (
    SELECT *, round(atan2(AVG(sin(m * pi() / 720)) OVER (PARTITION BY UserID, Week),
                          AVG(cos(m * pi() / 720)) OVER (PARTITION BY UserID, Week)) * 720 / pi()) AS centre
    FROM nights
)
SELECT UserID, Week, COUNT(*) AS nights, AVG(hours) AS mean_hours, STDDEV_SAMP(hours) AS sd_hours,
       STDDEV_SAMP((m - centre + 720) % 1440) AS sd_bedtime_minutes
FROM centred
GROUP BY UserID, Week
