-- Every declared rule with its kind and number of violating rows.
SELECT table_name, 'not_null' AS kind, column_name AS rule, null_rows AS violations FROM ({{not_null_violations}})
UNION ALL
SELECT table_name, 'check', column_name, violations FROM ({{check_rule_violations}})
UNION ALL
SELECT t.table_name, 'primary_key', 'primary key', CAST(COALESCE(SUM(d.occurrences), 0) AS BIGINT)
FROM (VALUES ('members'), ('programs'), ('weigh_ins'), ('body_measures'), ('workout_sets'), ('sleep_records')) t(table_name)
LEFT JOIN ({{duplicate_keys}}) d ON d.table_name = t.table_name
GROUP BY t.table_name
UNION ALL
SELECT f.table_name, 'foreign_key', f.rule, CAST(COALESCE(SUM(o.rows), 0) AS BIGINT)
FROM (VALUES ('weigh_ins', 'UserID', 'UserID references members'),
             ('body_measures', 'UserID', 'UserID references members'),
             ('workout_sets', 'UserID', 'UserID references members'),
             ('workout_sets', 'TrainingProgramID', 'TrainingProgramID references programs'),
             ('sleep_records', 'UserID', 'UserID references members')) f(table_name, column_name, rule)
LEFT JOIN ({{orphan_rows}}) o ON o.table_name = f.table_name AND o.column_name = f.column_name
GROUP BY f.table_name, f.rule
