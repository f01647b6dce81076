-- Training metrics of week 30 for the exercise named exactly 'Back Squat'.
SELECT * FROM ({{training_metrics}}) WHERE Week = 30 AND Exercise = 'Back Squat'
