-- Mean weigh-in per member and programme week, with the member's name and height.
SELECT a.UserID, m.FirstName || ' ' || m.LastName AS User_name, a.Week, a.AverageWeight, m.Height
FROM (
    SELECT UserID, Week, CAST(SUM(WeighIn) AS DOUBLE) / NULLIF(COUNT(WeighIn), 0) AS AverageWeight
    FROM weigh_ins GROUP BY UserID, Week
) a
JOIN members m ON m.UserID = a.UserID
