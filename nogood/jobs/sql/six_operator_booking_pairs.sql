SELECT t0.EmpID AS t0_EmpID, t0.ProjID AS t0_ProjID, t0.Hours AS t0_Hours, t0.Bonus AS t0_Bonus,
       t0.WeekStart AS t0_WeekStart, t0.LoadedAt AS t0_LoadedAt,
       t1.EmpID AS t1_EmpID, t1.ProjID AS t1_ProjID, t1.Hours AS t1_Hours, t1.Bonus AS t1_Bonus,
       t1.WeekStart AS t1_WeekStart, t1.LoadedAt AS t1_LoadedAt
FROM timesheets t0, timesheets t1
WHERE t0.EmpID = t1.EmpID AND t0.ProjID <> t1.ProjID AND t0.Hours > t1.Hours
  AND t0.Bonus < t1.Bonus AND t0.WeekStart <= t1.WeekStart AND t0.LoadedAt >= t1.LoadedAt
