SELECT t0.Bonus AS t0_Bonus, t0.Hours AS t0_Hours
FROM timesheets t0
WHERE t0.Bonus < t0.Hours
