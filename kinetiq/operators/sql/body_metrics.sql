-- Weekly body composition and the change from the member's previous available week.
WITH wb AS (
    SELECT *, CAST(Height AS DOUBLE) AS H,
           LAG(AverageWeight) OVER (PARTITION BY UserID ORDER BY Week) AS P
    FROM ({{weekly_body}})
),
m AS (
    SELECT *, (H / 100.0) * (H / 100.0) AS H2,
           AverageWeight * (1.0 - AverageBFP) AS LBM
    FROM wb
)
SELECT UserID, User_name, Week, AverageWeight, Height,
       AverageChest, AverageWaist, AverageNeck, AverageArm, AverageBFP,
       CASE WHEN H2 <> 0 THEN AverageWeight / H2 END AS BMI,
       CASE WHEN H2 <> 0 THEN LBM / H2 END AS FFMI,
       LBM,
       AverageWeight * AverageBFP AS BFM,
       CASE WHEN H <> 0 THEN AverageWaist / H END AS W2HR,
       COALESCE(AverageWeight - P, 0.0) AS Average_Weight_Loss,
       COALESCE(CASE WHEN AverageWeight <> 0 THEN (AverageWeight - P) / AverageWeight END, 0.0)
           AS Average_Weight_Loss_Pct
FROM m
