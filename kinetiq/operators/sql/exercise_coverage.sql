-- Per programme: early-week exercises (trimmed, lower-cased) not found in any later exercise text.
WITH s AS (
    SELECT w.* FROM workout_sets w WHERE w.TrainingProgramID IN (SELECT TrainingProgramID FROM programs)
),
base AS (SELECT DISTINCT TrainingProgramID FROM s WHERE Week BETWEEN 1 AND 20),
tokens AS (
    SELECT DISTINCT TrainingProgramID, lower(regexp_replace(Exercise, '^\s+|\s+$', '', 'g')) AS token
    FROM s WHERE Week BETWEEN 1 AND 20 AND Exercise IS NOT NULL
),
offered AS (
    SELECT DISTINCT TrainingProgramID, lower(Exercise) AS txt
    FROM s WHERE Week BETWEEN 21 AND 40 AND Exercise IS NOT NULL
),
missing AS (
    SELECT t.TrainingProgramID, t.token FROM tokens t
    WHERE NOT EXISTS (
        SELECT 1 FROM offered o
        WHERE o.TrainingProgramID = t.TrainingProgramID AND contains(o.txt, t.token))
)
SELECT b.TrainingProgramID,
       COUNT(m.token) = 0 AS covered,
       COALESCE(list_sort(list(m.token) FILTER (WHERE m.token IS NOT NULL)), []) AS missing
FROM base b LEFT JOIN missing m ON m.TrainingProgramID = b.TrainingProgramID
GROUP BY b.TrainingProgramID
