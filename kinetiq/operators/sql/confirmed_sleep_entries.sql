-- Sleep windows whose confirmation type contains 'enhanced' or 'auto' in any case.
WITH e AS (
    SELECT export_id, i + 1 AS entry_pos, json_extract(body, '$[' || i || ']') AS entry
    FROM (
        SELECT export_id, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i
        FROM sleep_exports WHERE json_valid(body) AND json_type(body) = 'ARRAY'
    )
)
SELECT export_id, CAST(entry_pos AS INTEGER) AS entry_pos
FROM e
WHERE json_type(entry, '$.sleepWindowConfirmationType') = 'VARCHAR'
  AND regexp_matches(lower(json_extract_string(entry, '$.sleepWindowConfirmationType')), 'enhanced|auto')
