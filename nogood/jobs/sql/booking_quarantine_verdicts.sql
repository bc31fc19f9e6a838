WITH k AS (SELECT EmpID, ProjID, WeekStart FROM timesheets
           WHERE EmpID IS NOT NULL AND ProjID IS NOT NULL AND WeekStart IS NOT NULL
           GROUP BY EmpID, ProjID, WeekStart HAVING count(DISTINCT rid) >= 2),
f AS (SELECT t.rid, coalesce(t.Bonus < t.Hours, false) AS row_rule, k.EmpID IS NOT NULL AS key_rule
      FROM timesheets t LEFT JOIN k ON t.EmpID = k.EmpID AND t.ProjID = k.ProjID AND t.WeekStart = k.WeekStart)
SELECT rid,
       CASE WHEN row_rule OR key_rule THEN 'quarantine' ELSE 'clean' END AS verdict,
       CASE WHEN row_rule AND key_rule THEN 'both' WHEN row_rule THEN 'row_rule'
            WHEN key_rule THEN 'key_rule' END AS reason
FROM f
