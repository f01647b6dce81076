-- Member weeks present in both the weekly weight and the weekly measurement means.
SELECT w.UserID, w.User_name, w.Week, w.AverageWeight, w.Height,
       b.AverageChest, b.AverageWaist, b.AverageNeck, b.AverageArm, b.AverageBFP
FROM ({{weekly_weight}}) w
JOIN ({{weekly_measurements}}) b ON b.UserID = w.UserID AND b.Week = w.Week
