-- NULL count of each column the warehouse declares required.
SELECT 'body_measures' AS table_name, 'UserID' AS column_name, COUNT(*) FILTER (WHERE UserID IS NULL) AS null_rows FROM body_measures
UNION ALL SELECT 'body_measures', 'Date', COUNT(*) FILTER (WHERE Date IS NULL) FROM body_measures
UNION ALL SELECT 'weigh_ins', 'UserID', COUNT(*) FILTER (WHERE UserID IS NULL) FROM weigh_ins
UNION ALL SELECT 'weigh_ins', 'Date', COUNT(*) FILTER (WHERE Date IS NULL) FROM weigh_ins
UNION ALL SELECT 'programs', 'TrainingProgramName', COUNT(*) FILTER (WHERE TrainingProgramName IS NULL) FROM programs
UNION ALL SELECT 'workout_sets', 'UserID', COUNT(*) FILTER (WHERE UserID IS NULL) FROM workout_sets
UNION ALL SELECT 'workout_sets', 'TrainingProgramID', COUNT(*) FILTER (WHERE TrainingProgramID IS NULL) FROM workout_sets
UNION ALL SELECT 'workout_sets', 'Date', COUNT(*) FILTER (WHERE Date IS NULL) FROM workout_sets
UNION ALL SELECT 'workout_sets', 'Exercise', COUNT(*) FILTER (WHERE Exercise IS NULL) FROM workout_sets
UNION ALL SELECT 'workout_sets', 'Set', COUNT(*) FILTER (WHERE Set IS NULL) FROM workout_sets
UNION ALL SELECT 'sleep_records', 'UserID', COUNT(*) FILTER (WHERE UserID IS NULL) FROM sleep_records
UNION ALL SELECT 'sleep_records', 'CalendarDate', COUNT(*) FILTER (WHERE CalendarDate IS NULL) FROM sleep_records
