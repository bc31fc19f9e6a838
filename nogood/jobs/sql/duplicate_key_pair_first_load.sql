WITH r AS (SELECT DISTINCT rid, EmpID, ProjID, WeekStart, LoadedAt FROM timesheets),
p AS (SELECT a.rid AS left_rid, b.rid AS right_rid,
             (a.LoadedAt < TIMESTAMP '2024-01-01 00:00:00' AND b.LoadedAt < TIMESTAMP '2024-01-01 00:00:00') AS in_first
      FROM r a JOIN r b ON a.EmpID = b.EmpID AND a.ProjID = b.ProjID AND a.WeekStart = b.WeekStart AND a.rid < b.rid)
SELECT left_rid, right_rid, CAST(CASE WHEN in_first THEN 1 ELSE 2 END AS INTEGER) AS first_load FROM p
