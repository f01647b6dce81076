-- Weigh-in sheet rows of started sheets with a weight; week from the sheet name; names split.
WITH r AS (
    SELECT _file, _sheet, _sheet_idx, _row, User_name, Date,
           CASE WHEN isnan(Height) THEN NULL ELSE Height END AS Height,
           CASE WHEN isnan(Weight) THEN NULL ELSE Weight END AS Weight,
           CASE WHEN isnan(Waist) THEN NULL ELSE Waist END AS Waist,
           CASE WHEN isnan(Arm) THEN NULL ELSE Arm END AS Arm,
           CASE WHEN isnan(Neck) THEN NULL ELSE Neck END AS Neck,
           CASE WHEN isnan(Chest) THEN NULL ELSE Chest END AS Chest
    FROM weigh_sheet_rows
),
g AS (
    SELECT *, FIRST_VALUE(Weight IS NOT NULL) OVER (
                  PARTITION BY _file, _sheet_idx ORDER BY _row
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS started,
           regexp_replace(regexp_replace(User_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS nm,
           regexp_split_to_array(regexp_replace(_sheet, '^\s+|\s+$', '', 'g'), '\s+')[2] AS tok
    FROM r
)
SELECT _file, _sheet_idx, _row, nm AS User_name, Height, Date, Weight, Waist, Arm, Neck, Chest,
       CASE WHEN nm <> '' THEN split_part(nm, ' ', 1) END AS FirstName,
       CASE WHEN strpos(nm, ' ') > 0 THEN substr(nm, strpos(nm, ' ') + 1) END AS LastName,
       CASE WHEN regexp_matches(tok, '^[+-]?[0-9]+$') THEN TRY_CAST(tok AS INTEGER) END AS Week
FROM g
WHERE started AND Weight IS NOT NULL
