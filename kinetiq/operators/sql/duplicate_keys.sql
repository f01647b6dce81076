-- Primary key values that are NULL or repeated.
SELECT 'members' AS table_name, UserID AS key_value, COUNT(*) AS occurrences FROM members GROUP BY UserID HAVING COUNT(*) > 1 OR UserID IS NULL
UNION ALL SELECT 'programs', TrainingProgramID, COUNT(*) FROM programs GROUP BY TrainingProgramID HAVING COUNT(*) > 1 OR TrainingProgramID IS NULL
UNION ALL SELECT 'weigh_ins', WeighInID, COUNT(*) FROM weigh_ins GROUP BY WeighInID HAVING COUNT(*) > 1 OR WeighInID IS NULL
UNION ALL SELECT 'body_measures', MeasurementID, COUNT(*) FROM body_measures GROUP BY MeasurementID HAVING COUNT(*) > 1 OR MeasurementID IS NULL
UNION ALL SELECT 'workout_sets', ExerciseID, COUNT(*) FROM workout_sets GROUP BY ExerciseID HAVING COUNT(*) > 1 OR ExerciseID IS NULL
UNION ALL SELECT 'sleep_records', SleepID, COUNT(*) FROM sleep_records GROUP BY SleepID HAVING COUNT(*) > 1 OR SleepID IS NULL
