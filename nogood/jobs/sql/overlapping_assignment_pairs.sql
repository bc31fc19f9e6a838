WITH spans AS (
  SELECT EmpID, ProjID, min(WeekStart) AS first_week, max(WeekStart) AS last_week
  FROM timesheets GROUP BY EmpID, ProjID)
SELECT t0.EmpID AS t0_EmpID, t0.ProjID AS t0_ProjID, t0.first_week AS t0_first_week, t0.last_week AS t0_last_week,
       t1.EmpID AS t1_EmpID, t1.ProjID AS t1_ProjID, t1.first_week AS t1_first_week, t1.last_week AS t1_last_week
FROM spans t0, spans t1
WHERE t0.EmpID = t1.EmpID AND t0.ProjID < t1.ProjID
  AND t0.first_week <= t1.last_week AND t1.first_week <= t0.last_week
