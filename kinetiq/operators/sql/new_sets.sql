-- Sets of valid sheet rows whose member, programme and day are not stored yet (NULL equal to NULL).
WITH r AS ({{resolve_training_rows}}),
v AS ({{validate_training_sheet_rows}}),
s AS ({{explode_sets}})
SELECT r._file, r._sheet_idx, r._row, r.Set, r.UserID, r.TrainingProgramID
FROM r
JOIN v ON v._file = r._file AND v._sheet_idx = r._sheet_idx AND v._row = r._row
JOIN s ON s._file = r._file AND s._sheet_idx = r._sheet_idx AND s._row = r._row AND s.Set = r.Set
WHERE len(v.reasons) = 0
  AND NOT EXISTS (
      SELECT 1 FROM workout_sets w
      WHERE w.UserID IS NOT DISTINCT FROM r.UserID
        AND w.TrainingProgramID IS NOT DISTINCT FROM r.TrainingProgramID
        AND w.Date IS NOT DISTINCT FROM s.Date)
