SELECT e.* FROM employees e
WHERE EXISTS (SELECT 1 FROM employees o
              WHERE o.Department = e.Department AND o.Manager <> e.Manager)
