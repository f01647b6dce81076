-- Display cards of the first training row per member, week and exercise (earliest date, then
-- programme name, split and lighter load, NULLs first).
WITH t AS ({{training_metrics}}),
f AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY UserID, Week, Exercise
            ORDER BY Date NULLS FIRST, TrainingProgramName NULLS FIRST, TrainingSplit NULLS FIRST,
                     Weight NULLS FIRST, TrainingProgramID NULLS FIRST) AS rn
        FROM t
    ) WHERE rn = 1
),
u AS (
    SELECT UserID, Week, Exercise, 'Weight' AS metric, CAST(Weight AS DOUBLE) AS v FROM f
    UNION ALL SELECT UserID, Week, Exercise, 'Sets' AS metric, CAST(Sets AS DOUBLE) AS v FROM f
    UNION ALL SELECT UserID, Week, Exercise, 'AverageReps' AS metric, CAST(AverageReps AS DOUBLE) AS v FROM f
    UNION ALL SELECT UserID, Week, Exercise, 'P1RM' AS metric, CAST(P1RM AS DOUBLE) AS v FROM f
    UNION ALL SELECT UserID, Week, Exercise, 'EVS' AS metric, CAST(EVS AS DOUBLE) AS v FROM f
    UNION ALL SELECT UserID, Week, Exercise, 'ATL' AS metric, CAST(ATL AS DOUBLE) AS v FROM f
    UNION ALL SELECT UserID, Week, Exercise, 'WI' AS metric, CAST(WI AS DOUBLE) AS v FROM f
)
SELECT UserID, Week, Exercise, metric,
       CASE WHEN v IS NOT NULL THEN CAST(ROUND(CAST(CAST(v AS VARCHAR) AS DECIMAL(38,20)), 4) AS DECIMAL(38,4))::VARCHAR END AS value
FROM u
