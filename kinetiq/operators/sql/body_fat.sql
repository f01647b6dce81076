-- Body-fat fraction of each cleaned weigh-in row from its own waist, neck and height.
WITH d AS (
    SELECT _file, _sheet_idx, _row, Waist, Neck, Height,
           CASE WHEN Waist > Neck AND Height > 0
                THEN 1.0324 - 0.19077 * log10(Waist - Neck) + 0.15456 * log10(Height) END AS density
    FROM ({{clean_weigh_rows}})
)
SELECT _file, _sheet_idx, _row,
       TRY_CAST(CASE WHEN density <> 0 THEN (495.0 / density - 450.0) / 100.0 END AS DECIMAL(5,4)) AS BFP
FROM d
