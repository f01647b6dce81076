-- Rows breaking each range or list rule; a NULL value passes.
SELECT 'body_measures' AS table_name, 'Waist' AS column_name, COUNT(*) FILTER (WHERE Waist < 0) AS violations FROM body_measures
UNION ALL SELECT 'body_measures', 'Arm', COUNT(*) FILTER (WHERE Arm < 0) FROM body_measures
UNION ALL SELECT 'body_measures', 'Neck', COUNT(*) FILTER (WHERE Neck < 0) FROM body_measures
UNION ALL SELECT 'body_measures', 'Chest', COUNT(*) FILTER (WHERE Chest < 0) FROM body_measures
UNION ALL SELECT 'body_measures', 'Week', COUNT(*) FILTER (WHERE Week < 1) FROM body_measures
UNION ALL SELECT 'body_measures', 'BFP', COUNT(*) FILTER (WHERE BFP < 0 OR BFP > 100) FROM body_measures
UNION ALL SELECT 'weigh_ins', 'WeighIn', COUNT(*) FILTER (WHERE WeighIn < 0) FROM weigh_ins
UNION ALL SELECT 'weigh_ins', 'Week', COUNT(*) FILTER (WHERE Week < 1) FROM weigh_ins
UNION ALL SELECT 'workout_sets', 'Set', COUNT(*) FILTER (WHERE Set <= 0) FROM workout_sets
UNION ALL SELECT 'workout_sets', 'Reps', COUNT(*) FILTER (WHERE Reps < 0) FROM workout_sets
UNION ALL SELECT 'workout_sets', 'RepTarget', COUNT(*) FILTER (WHERE RepTarget <= 0) FROM workout_sets
UNION ALL SELECT 'workout_sets', 'Weight', COUNT(*) FILTER (WHERE Weight < 0) FROM workout_sets
UNION ALL SELECT 'workout_sets', 'Week', COUNT(*) FILTER (WHERE Week < 1) FROM workout_sets
UNION ALL SELECT 'workout_sets', 'RPE', COUNT(*) FILTER (WHERE RPE < 1 OR RPE > 10) FROM workout_sets
UNION ALL SELECT 'workout_sets', 'ExerciseType', COUNT(*) FILTER (WHERE ExerciseType NOT IN ('compound', 'isolation', 'cardio', 'accessory', 'mobility', 'warmup')) FROM workout_sets
UNION ALL SELECT 'sleep_records', 'AwakeSleepSeconds', COUNT(*) FILTER (WHERE AwakeSleepSeconds < 0) FROM sleep_records
UNION ALL SELECT 'sleep_records', 'DeepSleepSeconds', COUNT(*) FILTER (WHERE DeepSleepSeconds < 0) FROM sleep_records
UNION ALL SELECT 'sleep_records', 'LightSleepSeconds', COUNT(*) FILTER (WHERE LightSleepSeconds < 0) FROM sleep_records
UNION ALL SELECT 'sleep_records', 'RemSleepSeconds', COUNT(*) FILTER (WHERE RemSleepSeconds < 0) FROM sleep_records
UNION ALL SELECT 'sleep_records', 'UnmeasurableSeconds', COUNT(*) FILTER (WHERE UnmeasurableSeconds < 0) FROM sleep_records
UNION ALL SELECT 'sleep_records', 'AverageRespiration', COUNT(*) FILTER (WHERE AverageRespiration < 0) FROM sleep_records
UNION ALL SELECT 'sleep_records', 'HighestRespiration', COUNT(*) FILTER (WHERE HighestRespiration < 0) FROM sleep_records
UNION ALL SELECT 'sleep_records', 'LowestRespiration', COUNT(*) FILTER (WHERE LowestRespiration < 0) FROM sleep_records
UNION ALL SELECT 'sleep_records', 'SleepEndTimestampGMT', COUNT(*) FILTER (WHERE SleepEndTimestampGMT <= SleepStartTimestampGMT) FROM sleep_records
