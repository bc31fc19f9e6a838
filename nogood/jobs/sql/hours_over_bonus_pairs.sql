SELECT t0.EmpID AS t0_EmpID, t0.Hours AS t0_Hours, t0.Bonus AS t0_Bonus,
       t1.EmpID AS t1_EmpID, t1.Hours AS t1_Hours, t1.Bonus AS t1_Bonus
FROM timesheets t0, timesheets t1
WHERE t0.EmpID = t1.EmpID AND t0.Hours > t1.Bonus
