-- Programme names in the training sheets not yet stored, one new id each by first date, then name.
WITH c AS ({{clean_training_rows}}),
per_name AS (
    SELECT Training_Program AS TrainingProgramName,
           arg_min(Date, struct_pack(f := _file, s := _sheet_idx, r := _row)) FILTER (WHERE Date IS NOT NULL) AS first_date
    FROM c WHERE Training_Program IS NOT NULL GROUP BY Training_Program
),
fresh AS (
    SELECT * FROM per_name p
    WHERE NOT EXISTS (SELECT 1 FROM programs s WHERE s.TrainingProgramName = p.TrainingProgramName)
)
SELECT CAST((SELECT COALESCE(MAX(TrainingProgramID), 0) FROM programs)
            + ROW_NUMBER() OVER (ORDER BY first_date NULLS LAST, TrainingProgramName) AS BIGINT) AS TrainingProgramID,
       TrainingProgramName
FROM fresh
