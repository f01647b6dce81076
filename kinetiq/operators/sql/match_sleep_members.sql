-- Each confirmed window with every member whose trimmed, lower-cased names equal its profile's.
WITH e AS ({{confirmed_sleep_entries}}),
p AS ({{read_profiles}}),
m AS (
    SELECT UserID, FirstName, LastName FROM members
    UNION ALL
    SELECT UserID, FirstName, LastName FROM ({{build_members}})
)
SELECT e.export_id, e.entry_pos, m.UserID
FROM e
JOIN p ON p.export_id = e.export_id
JOIN m ON lower(regexp_replace(m.FirstName, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(p.firstName, '^\s+|\s+$', '', 'g'))
      AND lower(regexp_replace(m.LastName, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(p.lastName, '^\s+|\s+$', '', 'g'))
