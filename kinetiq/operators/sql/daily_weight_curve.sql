-- Every member's weight on each day between their first and last weigh-in, with its 7-day mean.
WITH means AS (
    SELECT UserID, Date, CAST(SUM(WeighIn) AS DOUBLE) / COUNT(*) AS kg
    FROM weigh_ins
    WHERE Date IS NOT NULL AND WeighIn > 0 AND UserID IN (SELECT UserID FROM members)
    GROUP BY UserID, Date
),
calendar AS (
    SELECT UserID, CAST(UNNEST(GENERATE_SERIES(MIN(Date)::TIMESTAMP, MAX(Date)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS Date
    FROM means GROUP BY UserID
),
placed AS (
    SELECT c.UserID, c.Date, p.Date AS d0, p.kg AS kg0, n.Date AS d1, n.kg AS kg1
    FROM calendar c
    ASOF JOIN means p ON p.UserID = c.UserID AND c.Date >= p.Date
    ASOF JOIN means n ON n.UserID = c.UserID AND c.Date <= n.Date
),
curve AS (
    SELECT UserID, Date, d0 = Date AS measured,
           CASE WHEN d0 = d1 THEN kg0 ELSE (kg0 * (d1 - Date) + kg1 * (Date - d0)) / (d1 - d0) END AS weight
    FROM placed
)
SELECT UserID, Date, measured, weight,
       AVG(weight) OVER (PARTITION BY UserID ORDER BY Date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS trend
FROM curve
