-- Fact rows equal in every column but the generated id: smallest id and extra copies.
SELECT 'weigh_ins' AS table_name, MIN(WeighInID) AS kept_id, COUNT(*) - 1 AS copies
FROM weigh_ins GROUP BY UserID, Date, WeighIn, Week HAVING COUNT(*) > 1
UNION ALL
SELECT 'body_measures', MIN(MeasurementID), COUNT(*) - 1
FROM body_measures GROUP BY UserID, Date, Waist, Arm, Neck, Chest, Week, BFP HAVING COUNT(*) > 1
UNION ALL
SELECT 'workout_sets', MIN(ExerciseID), COUNT(*) - 1
FROM workout_sets
GROUP BY UserID, TrainingProgramID, Date, TrainingSplit, Exercise, Set, Weight, Reps, RepTarget,
         Week, ExerciseType, RPE, RestPeriodSeconds, Comments, exercise_order
HAVING COUNT(*) > 1
UNION ALL
SELECT 'sleep_records', MIN(SleepID), COUNT(*) - 1
FROM sleep_records
GROUP BY UserID, CalendarDate, SleepStartTimestampGMT, SleepEndTimestampGMT, AwakeSleepSeconds,
         DeepSleepSeconds, LightSleepSeconds, RemSleepSeconds, UnmeasurableSeconds,
         AverageRespiration, HighestRespiration, LowestRespiration, Retro, SleepWindowConfirmationType
HAVING COUNT(*) > 1
