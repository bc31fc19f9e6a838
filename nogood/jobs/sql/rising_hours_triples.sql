SELECT t0.EmpID AS t0_EmpID, t0.WeekStart AS t0_WeekStart, t0.Hours AS t0_Hours,
       t1.EmpID AS t1_EmpID, t1.WeekStart AS t1_WeekStart, t1.Hours AS t1_Hours,
       t2.EmpID AS t2_EmpID, t2.WeekStart AS t2_WeekStart, t2.Hours AS t2_Hours
FROM timesheets t0, timesheets t1, timesheets t2
WHERE t0.EmpID = t1.EmpID AND t1.EmpID = t2.EmpID
  AND t0.WeekStart < t1.WeekStart AND t1.WeekStart < t2.WeekStart
  AND t0.Hours < t1.Hours AND t1.Hours < t2.Hours
