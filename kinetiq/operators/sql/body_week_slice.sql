-- Body metrics of week 30, changes still measured against each member's previous week.
SELECT UserID, Week, User_name, AverageWeight, Height, AverageChest, AverageWaist, AverageNeck,
       AverageArm, AverageBFP, BMI, FFMI, LBM, BFM, W2HR, Average_Weight_Loss, Average_Weight_Loss_Pct
FROM ({{body_metrics}})
WHERE Week = 30
