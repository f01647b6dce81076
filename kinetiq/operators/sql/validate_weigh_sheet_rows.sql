-- Sorted names of the rules each cleaned weigh-in row breaks; empty when it is valid.
WITH c AS ({{clean_weigh_rows}}),
b AS ({{body_fat}})
SELECT c._file, c._sheet_idx, c._row,
       list_sort(list_filter([
           CASE WHEN c.LastName IS NULL OR length(c.FirstName) > 100 OR length(c.LastName) > 100 THEN 'name' END,
           CASE WHEN c.Date IS NULL THEN 'date' END,
           CASE WHEN c.Week IS NULL OR c.Week < 1 THEN 'week' END,
           CASE WHEN c.Weight < 0 OR (c.Weight IS NOT NULL AND TRY_CAST(c.Weight AS DECIMAL(5,2)) IS NULL) THEN 'weight' END,
           CASE WHEN c.Waist < 0 OR c.Arm < 0 OR c.Neck < 0 OR c.Chest < 0
                  OR (c.Waist IS NOT NULL AND TRY_CAST(c.Waist AS DECIMAL(5,2)) IS NULL)
                  OR (c.Arm IS NOT NULL AND TRY_CAST(c.Arm AS DECIMAL(5,2)) IS NULL)
                  OR (c.Neck IS NOT NULL AND TRY_CAST(c.Neck AS DECIMAL(5,2)) IS NULL)
                  OR (c.Chest IS NOT NULL AND TRY_CAST(c.Chest AS DECIMAL(5,2)) IS NULL) THEN 'tape' END,
           CASE WHEN b.BFP < 0 OR b.BFP > 100 THEN 'bfp' END
       ], lambda x: x IS NOT NULL)) AS reasons
FROM c JOIN b ON b._file = c._file AND b._sheet_idx = c._sheet_idx AND b._row = c._row
