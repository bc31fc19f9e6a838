SELECT rid, count(*) AS copies
FROM timesheets
GROUP BY rid, EmpID, ProjID, Role, Hours, Bonus, WeekStart, LoadedAt, Note
HAVING count(*) >= 2
