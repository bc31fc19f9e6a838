SELECT t0.EmpID AS t0_EmpID, t0.ProjID AS t0_ProjID, t0.LoadedAt AS t0_LoadedAt,
       t1.EmpID AS t1_EmpID, t1.ProjID AS t1_ProjID, t1.LoadedAt AS t1_LoadedAt
FROM timesheets t0, timesheets t1
WHERE t0.EmpID = t1.EmpID AND t0.ProjID = t1.ProjID AND t0.LoadedAt > t1.LoadedAt
