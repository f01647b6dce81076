-- Heights, waists and weights of weigh-in sheets typed in metres, inches and pounds, with their conversion.
WITH r AS ({{clean_weigh_rows}}),
usual AS (SELECT User_name, QUANTILE_DISC(Weight, 0.5) AS kg FROM r WHERE Weight > 0 GROUP BY User_name)
SELECT _file, _sheet_idx, _row, 'Height' AS column_name, Height AS old_value, Height * 100 AS new_value
FROM r WHERE Height > 0 AND Height < 3
UNION ALL
SELECT _file, _sheet_idx, _row, 'Waist', Waist, Waist * 2.54::DOUBLE
FROM r WHERE Waist > 0 AND Waist <= Neck AND Waist * 2.54::DOUBLE > Neck
UNION ALL
SELECT _file, _sheet_idx, _row, 'Weight', r.Weight, r.Weight / 2.20462::DOUBLE
FROM r JOIN usual u ON u.User_name = r.User_name WHERE r.Weight > 1.5::DOUBLE * u.kg
