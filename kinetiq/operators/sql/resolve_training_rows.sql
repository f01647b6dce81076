-- Member and programme ids of each exploded set, members and programmes including new ones.
WITH s AS ({{explode_sets}}),
c AS ({{clean_training_rows}}),
m AS (
    SELECT UserID, regexp_replace(FirstName, '^\s+|\s+$', '', 'g') || ' ' || regexp_replace(LastName, '^\s+|\s+$', '', 'g') AS name
    FROM members
    UNION ALL
    SELECT UserID, FirstName || ' ' || LastName FROM ({{build_members}})
),
p AS (
    SELECT TrainingProgramID, TrainingProgramName FROM programs
    UNION ALL
    SELECT TrainingProgramID, TrainingProgramName FROM ({{build_programs}})
)
SELECT s._file, s._sheet_idx, s._row, s.Set, m.UserID, p.TrainingProgramID
FROM s
JOIN c ON c._file = s._file AND c._sheet_idx = s._sheet_idx AND c._row = s._row
JOIN m ON m.name = c.FirstName || ' ' || c.LastName
JOIN p ON p.TrainingProgramName = s.Training_Program
