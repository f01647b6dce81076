-- Highest set number and mean reps per member, day, programme, split, exercise and load.
SELECT UserID, User_name, TrainingProgramID, TrainingProgramName, Date, TrainingSplit, Exercise,
       Weight, Week, MAX(Set) AS Sets,
       CAST(SUM(Reps) AS DOUBLE) / NULLIF(COUNT(Reps), 0) AS AverageReps
FROM ({{training_sets}})
GROUP BY UserID, User_name, TrainingProgramID, TrainingProgramName, Date, TrainingSplit,
         Exercise, Weight, Week
