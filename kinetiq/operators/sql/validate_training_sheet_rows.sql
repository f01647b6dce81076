-- Sorted names of the rules each cleaned training row breaks; empty when it is valid.
WITH c AS ({{clean_training_rows}}),
p AS (
    SELECT *, list_transform(string_split(Reps, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS pieces
    FROM c
)
SELECT _file, _sheet_idx, _row,
       list_sort(list_filter([
           CASE WHEN LastName IS NULL OR length(FirstName) > 100 OR length(LastName) > 100 THEN 'name' END,
           CASE WHEN Week IS NULL OR Week < 1 THEN 'week' END,
           CASE WHEN Training_Program IS NULL THEN 'program' END,
           CASE WHEN Exercise IS NULL OR length(Exercise) > 100 THEN 'exercise' END,
           CASE WHEN length(Split) > 100 THEN 'split' END,
           CASE WHEN COALESCE(list_bool_or(list_transform(pieces, lambda x:
                    x <> '' AND (NOT regexp_matches(x, '^[+-]?[0-9]+(\.0+)?$')
                        OR COALESCE(TRY_CAST(regexp_replace(x, '\.0+$', '') AS INTEGER) < 0, true)))), false)
                THEN 'reps' END,
           CASE WHEN Weight < 0 OR (Weight IS NOT NULL AND TRY_CAST(Weight AS DECIMAL(6,2)) IS NULL) THEN 'weight' END
       ], lambda x: x IS NOT NULL)) AS reasons
FROM p
