-- The exercises offered within each training week, text compared exactly.
SELECT DISTINCT Week, Exercise FROM ({{training_metrics}})
