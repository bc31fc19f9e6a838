SELECT t0.EmpID AS t0_EmpID, t0.ProjID AS t0_ProjID, t0.Hours AS t0_Hours, t0.Bonus AS t0_Bonus,
       t1.EmpID AS t1_EmpID, t1.ProjID AS t1_ProjID, t1.Hours AS t1_Hours, t1.Bonus AS t1_Bonus
FROM timesheets t0, timesheets t1
WHERE t0.EmpID = t1.EmpID AND t0.ProjID = t1.ProjID AND t0.Hours > t1.Hours AND t0.Bonus < t1.Bonus
  AND (t0.LoadedAt >= TIMESTAMP '2024-07-01 00:00:00' OR t1.LoadedAt >= TIMESTAMP '2024-07-01 00:00:00')
