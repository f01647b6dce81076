-- One weigh-in and measurement fact per cleaned row and member of the same name (stored or new).
WITH c AS ({{clean_weigh_rows}}),
b AS ({{body_fat}}),
m AS (
    SELECT UserID, regexp_replace(FirstName, '^\s+|\s+$', '', 'g') || ' ' || regexp_replace(LastName, '^\s+|\s+$', '', 'g') AS name
    FROM members
    UNION ALL
    SELECT UserID, FirstName || ' ' || LastName FROM ({{build_members}})
)
SELECT c._file, c._sheet_idx, c._row, m.UserID, c.Date, c.Week,
       TRY_CAST(c.Weight AS DECIMAL(5,2)) AS WeighIn,
       TRY_CAST(c.Waist AS DECIMAL(5,2)) AS Waist, TRY_CAST(c.Arm AS DECIMAL(5,2)) AS Arm,
       TRY_CAST(c.Neck AS DECIMAL(5,2)) AS Neck, TRY_CAST(c.Chest AS DECIMAL(5,2)) AS Chest,
       b.BFP
FROM c
JOIN m ON m.name = c.FirstName || ' ' || c.LastName
JOIN b ON b._file = c._file AND b._sheet_idx = c._sheet_idx AND b._row = c._row
