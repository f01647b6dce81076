-- Members ranked on each exercise by their best projected one-rep maximum per kilogram of body weight.
WITH best AS (
    SELECT * FROM ({{personal_records}})
    QUALIFY ROW_NUMBER() OVER (PARTITION BY UserID, Exercise ORDER BY Date DESC) = 1
),
days AS (
    SELECT UserID, Date, CAST(SUM(WeighIn) AS DOUBLE) / COUNT(*) AS kg
    FROM weigh_ins WHERE Date IS NOT NULL AND WeighIn > 0 GROUP BY UserID, Date
),
lifts AS (
    SELECT b.UserID, b.Exercise, b.Date, b.P1RM, d.kg AS body_weight, b.P1RM / d.kg AS relative_strength
    FROM best b ASOF JOIN days d ON b.UserID = d.UserID AND b.Date >= d.Date
)
SELECT *, RANK() OVER (PARTITION BY Exercise ORDER BY ROUND(relative_strength, 6) DESC) AS position,
       COUNT(*) OVER (PARTITION BY Exercise) AS ranked
FROM lifts
