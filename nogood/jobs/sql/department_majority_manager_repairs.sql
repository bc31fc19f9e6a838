WITH r AS (SELECT DISTINCT rid, Department, Manager FROM employees
           WHERE Department IS NOT NULL AND Manager IS NOT NULL),
v AS (SELECT Department, Manager, count(*) AS votes FROM r GROUP BY Department, Manager),
m AS (SELECT Department, Manager AS suggested_manager FROM (
        SELECT *, row_number() OVER (PARTITION BY Department ORDER BY votes DESC, Manager) AS k FROM v) x
      WHERE k = 1)
SELECT r.rid, r.Department, r.Manager, m.suggested_manager
FROM r JOIN m ON r.Department = m.Department
WHERE r.Manager <> m.suggested_manager
