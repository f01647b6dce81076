-- Projected one-rep maximum, effective volume, load per rep and workout intensity.
WITH j AS (
    SELECT r.*, b.AverageWeight,
           CAST(FLOOR(r.AverageReps) AS BIGINT) AS n,
           CASE WHEN r.Weight = 0 THEN 1.0 ELSE CAST(r.Weight AS DOUBLE) END AS load
    FROM ({{rep_averages}}) r
    JOIN ({{weekly_body}}) b ON b.UserID = r.UserID AND b.Week = r.Week
),
p AS (
    SELECT *,
           CASE WHEN AverageReps > 15 THEN CAST(0.63 AS DOUBLE) - CAST(0.025 AS DOUBLE) * (n - 15)
                ELSE CAST(CAST(CASE n
                    WHEN 1 THEN 1.00 WHEN 2 THEN 0.95 WHEN 3 THEN 0.93 WHEN 4 THEN 0.90
                    WHEN 5 THEN 0.87 WHEN 6 THEN 0.85 WHEN 7 THEN 0.83 WHEN 8 THEN 0.80
                    WHEN 9 THEN 0.77 WHEN 10 THEN 0.75 WHEN 11 THEN 0.73 WHEN 12 THEN 0.70
                    WHEN 13 THEN 0.68 WHEN 14 THEN 0.65 WHEN 15 THEN 0.63 END AS DECIMAL(5,4)) AS DOUBLE)
           END AS pct
    FROM j
),
m AS (
    SELECT *,
           CASE WHEN Weight = 0 THEN AverageWeight / NULLIF(pct, 0) - AverageWeight
                ELSE CAST(Weight AS DOUBLE) / NULLIF(pct, 0) END AS p1rm,
           load * AverageReps * CAST(Sets AS DOUBLE) * pct AS evs,
           CASE WHEN AverageReps <> 0 THEN load / AverageReps END AS atl
    FROM p
)
SELECT UserID, User_name, TrainingProgramID, TrainingProgramName, Date, TrainingSplit, Exercise,
       Weight, Week, Sets, AverageReps, AverageWeight,
       CASE WHEN AverageReps = 0 THEN 0.0 ELSE p1rm END AS P1RM,
       CASE WHEN AverageReps = 0 THEN 0.0 ELSE evs END AS EVS,
       CASE WHEN AverageReps = 0 THEN 0.0 ELSE atl END AS ATL,
       CASE WHEN AverageReps = 0 THEN 0.0 ELSE evs * atl END AS WI
FROM m
