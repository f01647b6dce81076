-- One row per exercise with its usual spelling and type.
WITH texts AS (
    SELECT Exercise AS stored, LOWER(ExerciseType) AS kind,
           REGEXP_REPLACE(REGEXP_REPLACE(Exercise, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS spelling
    FROM workout_sets
),
named AS (SELECT *, LOWER(spelling) AS exercise_key FROM texts WHERE spelling <> ''),
spellings AS (
    SELECT exercise_key, spelling, ROW_NUMBER() OVER (PARTITION BY exercise_key ORDER BY COUNT(*) DESC, spelling) AS place
    FROM named GROUP BY exercise_key, spelling
),
kinds AS (
    SELECT exercise_key, kind, ROW_NUMBER() OVER (PARTITION BY exercise_key ORDER BY COUNT(*) DESC, kind) AS place
    FROM named WHERE kind IN ('compound', 'isolation', 'cardio', 'accessory', 'mobility', 'warmup')
    GROUP BY exercise_key, kind
)
SELECT n.exercise_key, ANY_VALUE(s.spelling) AS Exercise, ANY_VALUE(k.kind) AS ExerciseType, COUNT(*) AS sets,
       COUNT(DISTINCT n.stored) AS spellings
FROM named n JOIN spellings s ON s.exercise_key = n.exercise_key AND s.place = 1
LEFT JOIN kinds k ON k.exercise_key = n.exercise_key AND k.place = 1
GROUP BY n.exercise_key
