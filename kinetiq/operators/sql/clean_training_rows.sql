-- Training sheet rows of started sheets with a date; week from the sheet name; names split.
WITH g AS (
    SELECT *, FIRST_VALUE(Date IS NOT NULL) OVER (
                  PARTITION BY _file, _sheet_idx ORDER BY _row
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS started,
           regexp_replace(regexp_replace(User_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS nm,
           regexp_split_to_array(regexp_replace(_sheet, '^\s+|\s+$', '', 'g'), '\s+')[2] AS tok
    FROM training_sheet_rows
)
SELECT _file, _sheet_idx, _row, nm AS User_name, Training_Program, Date, Split, Exercise,
       Number_of_Sets, CASE WHEN isnan(Weight) THEN NULL ELSE Weight END AS Weight, Reps,
       CASE WHEN nm <> '' THEN split_part(nm, ' ', 1) END AS FirstName,
       CASE WHEN strpos(nm, ' ') > 0 THEN substr(nm, strpos(nm, ' ') + 1) END AS LastName,
       CASE WHEN regexp_matches(tok, '^[+-]?[0-9]+$') THEN TRY_CAST(tok AS INTEGER) END AS Week
FROM g
WHERE started AND Date IS NOT NULL
