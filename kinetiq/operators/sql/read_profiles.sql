-- First and last name of each profile file, text exactly as written; anything else is NULL.
SELECT export_id,
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.firstName') = 'VARCHAR'
            THEN json_extract_string(body, '$.firstName') END AS firstName,
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.lastName') = 'VARCHAR'
            THEN json_extract_string(body, '$.lastName') END AS lastName
FROM profile_exports
