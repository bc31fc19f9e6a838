SELECT EmpID, ProjID, WeekStart, count(*) AS rows, count(DISTINCT rid) AS distinct_rids
FROM timesheets
WHERE EmpID IS NOT NULL AND ProjID IS NOT NULL AND WeekStart IS NOT NULL
GROUP BY EmpID, ProjID, WeekStart
HAVING count(DISTINCT rid) >= 2
