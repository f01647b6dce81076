-- Mean change in weight, lean mass and body fat of the members who followed each programme.
WITH weeks AS (
    SELECT DISTINCT s.UserID, s.TrainingProgramID, s.Week, b.AverageWeight, b.LBM, b.AverageBFP
    FROM workout_sets s JOIN ({{body_metrics}}) b ON b.UserID = s.UserID AND b.Week = s.Week
),
pairs AS (
    SELECT UserID, TrainingProgramID, COUNT(DISTINCT Week) AS weeks FROM weeks GROUP BY ALL HAVING COUNT(DISTINCT Week) > 1
),
long AS (
    SELECT UserID, TrainingProgramID, Week, 'w' AS m, CAST(AverageWeight AS DOUBLE) AS v FROM weeks
    UNION ALL SELECT UserID, TrainingProgramID, Week, 'l', LBM FROM weeks
    UNION ALL SELECT UserID, TrainingProgramID, Week, 'b', AverageBFP FROM weeks
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY UserID, TrainingProgramID, m ORDER BY Week) AS first,
           ROW_NUMBER() OVER (PARTITION BY UserID, TrainingProgramID, m ORDER BY Week DESC) AS last
    FROM long WHERE v IS NOT NULL
),
changes AS (
    SELECT a.UserID, a.TrainingProgramID, a.m, z.v - a.v AS change
    FROM ranked a JOIN ranked z ON a.UserID = z.UserID AND a.TrainingProgramID = z.TrainingProgramID AND a.m = z.m
    WHERE a.first = 1 AND z.last = 1 AND z.Week > a.Week
),
means AS (
    SELECT TrainingProgramID, AVG(change) FILTER (m = 'w') AS w, AVG(change) FILTER (m = 'l') AS l,
           AVG(change) FILTER (m = 'b') AS b
    FROM changes GROUP BY TrainingProgramID
),
counts AS (SELECT TrainingProgramID, COUNT(*) AS members, AVG(weeks) AS mean_weeks FROM pairs GROUP BY TrainingProgramID)
SELECT p.TrainingProgramID, p.TrainingProgramName, COALESCE(c.members, 0) AS members, c.mean_weeks,
       m.w AS weight_change, m.l AS lbm_change, m.b AS bfp_change
FROM programs p LEFT JOIN counts c ON c.TrainingProgramID = p.TrainingProgramID
LEFT JOIN means m ON m.TrainingProgramID = p.TrainingProgramID
