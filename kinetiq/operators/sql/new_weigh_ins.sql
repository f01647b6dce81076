-- Valid weigh-in facts whose member and date are not stored yet (NULL equal to NULL).
WITH f AS ({{split_body_facts}}),
v AS ({{validate_weigh_sheet_rows}})
SELECT f._file, f._sheet_idx, f._row, f.UserID, f.Date, f.WeighIn, f.Week
FROM f JOIN v ON v._file = f._file AND v._sheet_idx = f._sheet_idx AND v._row = f._row
WHERE len(v.reasons) = 0
  AND NOT EXISTS (
      SELECT 1 FROM weigh_ins w
      WHERE w.UserID IS NOT DISTINCT FROM f.UserID AND w.Date IS NOT DISTINCT FROM f.Date)
