-- One row per comma-separated rep entry; empty entries keep later positions; unreadable lists give none.
WITH c AS ({{clean_training_rows}}),
p AS (
    SELECT *, list_transform(string_split(Reps, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS pieces
    FROM c WHERE Reps IS NOT NULL
),
ok AS (
    SELECT * FROM p
    WHERE list_bool_and(list_transform(pieces, lambda x: x = '' OR (regexp_matches(x, '^[+-]?[0-9]+(\.0+)?$')
                   AND TRY_CAST(regexp_replace(x, '\.0+$', '') AS INTEGER) IS NOT NULL)))
),
e AS (SELECT *, generate_subscripts(pieces, 1) AS pos, unnest(pieces) AS piece FROM ok)
SELECT _file, _sheet_idx, _row, CAST(pos AS INTEGER) AS Set,
       TRY_CAST(regexp_replace(piece, '\.0+$', '') AS INTEGER) AS Reps,
       User_name, Training_Program, Date, Split, Exercise, Weight, Week
FROM e WHERE piece <> ''
