-- New people in the weigh-in sheets, numbered above the largest stored id by first date, then name.
WITH c AS ({{clean_weigh_rows}}),
r AS (
    SELECT *, FirstName || ' ' || LastName AS name, struct_pack(f := _file, s := _sheet_idx, r := _row) AS pos
    FROM c WHERE FirstName IS NOT NULL AND LastName IS NOT NULL
),
per_name AS (
    SELECT name, MIN(FirstName) AS FirstName, MIN(LastName) AS LastName,
           arg_min(Height, pos) FILTER (WHERE Height IS NOT NULL) AS Height,
           arg_min(Date, pos) FILTER (WHERE Date IS NOT NULL) AS first_date
    FROM r GROUP BY name
),
stored AS (
    SELECT regexp_replace(FirstName, '^\s+|\s+$', '', 'g') || ' ' || regexp_replace(LastName, '^\s+|\s+$', '', 'g') AS name
    FROM members
),
fresh AS (SELECT * FROM per_name p WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.name = p.name))
SELECT CAST((SELECT COALESCE(MAX(UserID), 0) FROM members)
            + ROW_NUMBER() OVER (ORDER BY first_date NULLS LAST, name) AS BIGINT) AS UserID,
       FirstName, LastName, TRY_CAST(Height AS DECIMAL(5,2)) AS Height
FROM fresh
