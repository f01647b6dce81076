-- One display card per member, week and body metric, the value written with four decimals, rounded half up from its shortest decimal form.
WITH b AS ({{body_metrics}}),
u AS (
    SELECT UserID, Week, 'BMI' AS metric, CAST(BMI AS DOUBLE) AS v FROM b
    UNION ALL SELECT UserID, Week, 'FFMI' AS metric, CAST(FFMI AS DOUBLE) AS v FROM b
    UNION ALL SELECT UserID, Week, 'LBM' AS metric, CAST(LBM AS DOUBLE) AS v FROM b
    UNION ALL SELECT UserID, Week, 'BFM' AS metric, CAST(BFM AS DOUBLE) AS v FROM b
    UNION ALL SELECT UserID, Week, 'W2HR' AS metric, CAST(W2HR AS DOUBLE) AS v FROM b
    UNION ALL SELECT UserID, Week, 'AverageWeight' AS metric, CAST(AverageWeight AS DOUBLE) AS v FROM b
    UNION ALL SELECT UserID, Week, 'AverageChest' AS metric, CAST(AverageChest AS DOUBLE) AS v FROM b
    UNION ALL SELECT UserID, Week, 'AverageWaist' AS metric, CAST(AverageWaist AS DOUBLE) AS v FROM b
    UNION ALL SELECT UserID, Week, 'AverageNeck' AS metric, CAST(AverageNeck AS DOUBLE) AS v FROM b
    UNION ALL SELECT UserID, Week, 'AverageArm' AS metric, CAST(AverageArm AS DOUBLE) AS v FROM b
    UNION ALL SELECT UserID, Week, 'AverageBFP' AS metric, CAST(AverageBFP AS DOUBLE) AS v FROM b
)
SELECT UserID, Week, metric,
       CASE WHEN v IS NOT NULL THEN CAST(ROUND(CAST(CAST(v AS VARCHAR) AS DECIMAL(38,20)), 4) AS DECIMAL(38,4))::VARCHAR END AS value
FROM u
