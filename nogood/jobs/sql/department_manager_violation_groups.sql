SELECT Department, count(*) AS rows, count(DISTINCT Manager) AS managers,
       count(*) * count(*) - sum(per_manager) AS violating_pairs
FROM (SELECT Department, Manager, count(*) OVER (PARTITION BY Department, Manager) AS per_manager
      FROM employees WHERE Department IS NOT NULL AND Manager IS NOT NULL) g
GROUP BY Department
HAVING count(DISTINCT Manager) >= 2
