-- Valid matched windows whose member, calendar date and start are not stored yet (NULL equal to NULL).
WITH m AS ({{match_sleep_members}}),
p AS ({{_parsed_sleep_entries}}),
v AS ({{validate_sleep_entries}})
SELECT m.export_id, m.entry_pos, m.UserID
FROM m
JOIN p ON p.export_id = m.export_id AND p.entry_pos = m.entry_pos
JOIN v ON v.export_id = m.export_id AND v.entry_pos = m.entry_pos
WHERE len(v.reasons) = 0
  AND NOT EXISTS (
      SELECT 1 FROM sleep_records s
      WHERE s.UserID IS NOT DISTINCT FROM m.UserID
        AND s.CalendarDate IS NOT DISTINCT FROM p.cal_date
        AND s.SleepStartTimestampGMT IS NOT DISTINCT FROM p.start_ts)
