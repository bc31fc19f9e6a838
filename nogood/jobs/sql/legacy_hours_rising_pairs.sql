SELECT t0.EmpID AS t0_EmpID, t0.WeekStart AS t0_WeekStart, t0.Hours AS t0_Hours,
       t1.EmpID AS t1_EmpID, t1.WeekStart AS t1_WeekStart, t1.Hours AS t1_Hours
FROM timesheets t0, timesheets t1
WHERE t0.EmpID = t1.EmpID AND t0.WeekStart = t1.WeekStart AND t0.Hours < t1.Hours
