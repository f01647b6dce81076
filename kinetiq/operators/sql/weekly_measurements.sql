-- Mean tape measurements and body-fat fraction per member and programme week.
SELECT a.UserID, m.FirstName || ' ' || m.LastName AS User_name, a.Week,
       a.AverageChest, a.AverageWaist, a.AverageNeck, a.AverageArm, a.AverageBFP, m.Height
FROM (
    SELECT UserID, Week,
           CAST(SUM(Chest) AS DOUBLE) / NULLIF(COUNT(Chest), 0) AS AverageChest,
           CAST(SUM(Waist) AS DOUBLE) / NULLIF(COUNT(Waist), 0) AS AverageWaist,
           CAST(SUM(Neck) AS DOUBLE) / NULLIF(COUNT(Neck), 0) AS AverageNeck,
           CAST(SUM(Arm) AS DOUBLE) / NULLIF(COUNT(Arm), 0) AS AverageArm,
           CAST(SUM(BFP) AS DOUBLE) / NULLIF(COUNT(BFP), 0) AS AverageBFP
    FROM body_measures GROUP BY UserID, Week
) a
JOIN members m ON m.UserID = a.UserID
