SELECT t0.EmpID AS t0_EmpID, t0.LoadedAt AS t0_LoadedAt, t1.ID AS t1_ID, t1.UpdatedAt AS t1_UpdatedAt
FROM timesheets t0, employees t1
WHERE t0.EmpID = t1.ID AND t0.LoadedAt < t1.UpdatedAt
