-- Non-NULL member or programme ids of fact rows that have no parent row.
SELECT 'weigh_ins' AS table_name, 'UserID' AS column_name, UserID AS key_value, COUNT(*) AS rows
FROM weigh_ins WHERE UserID IS NOT NULL AND UserID NOT IN (SELECT UserID FROM members WHERE UserID IS NOT NULL) GROUP BY UserID
UNION ALL SELECT 'body_measures', 'UserID', UserID, COUNT(*)
FROM body_measures WHERE UserID IS NOT NULL AND UserID NOT IN (SELECT UserID FROM members WHERE UserID IS NOT NULL) GROUP BY UserID
UNION ALL SELECT 'workout_sets', 'UserID', UserID, COUNT(*)
FROM workout_sets WHERE UserID IS NOT NULL AND UserID NOT IN (SELECT UserID FROM members WHERE UserID IS NOT NULL) GROUP BY UserID
UNION ALL SELECT 'workout_sets', 'TrainingProgramID', TrainingProgramID, COUNT(*)
FROM workout_sets WHERE TrainingProgramID IS NOT NULL AND TrainingProgramID NOT IN (SELECT TrainingProgramID FROM programs WHERE TrainingProgramID IS NOT NULL) GROUP BY TrainingProgramID
UNION ALL SELECT 'sleep_records', 'UserID', UserID, COUNT(*)
FROM sleep_records WHERE UserID IS NOT NULL AND UserID NOT IN (SELECT UserID FROM members WHERE UserID IS NOT NULL) GROUP BY UserID
