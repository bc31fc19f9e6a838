WITH r AS (SELECT DISTINCT rid, Department, Manager FROM employees
           WHERE Department IS NOT NULL AND Manager IS NOT NULL)
SELECT a.rid, a.Department, count(DISTINCT b.rid) AS degree
FROM r a JOIN r b ON a.Department = b.Department AND a.Manager <> b.Manager AND a.rid <> b.rid
GROUP BY a.rid, a.Department
