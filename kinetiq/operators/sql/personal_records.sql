-- Days on which a member beat their best projected one-rep maximum on an exercise.
WITH days AS (
    SELECT UserID, LOWER(REGEXP_REPLACE(Exercise, '^\s+|\s+$', '', 'g')) AS Exercise, Date,
           MAX(CAST(Weight AS DOUBLE) / LIST_EXTRACT(
               [1.00, 0.95, 0.93, 0.90, 0.87, 0.85, 0.83, 0.80, 0.77, 0.75, 0.73, 0.70, 0.68, 0.65, 0.63]::DOUBLE[],
               CAST(FLOOR(AverageReps) AS BIGINT))) AS P1RM
    FROM ({{rep_averages}})
    WHERE Date IS NOT NULL AND Exercise IS NOT NULL AND Weight > 0 AND AverageReps >= 1 AND AverageReps <= 15
    GROUP BY 1, 2, 3
),
best AS (
    SELECT *, (SELECT MAX(e.P1RM) FROM days e
               WHERE e.UserID = d.UserID AND e.Exercise = d.Exercise AND e.Date < d.Date) AS previous_best
    FROM days d
)
SELECT UserID, Exercise, Date, P1RM, previous_best FROM best
WHERE previous_best IS NULL OR P1RM > previous_best + 0.001
