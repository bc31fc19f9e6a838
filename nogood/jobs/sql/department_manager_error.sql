WITH n AS (SELECT count(*) AS n FROM employees),
p AS (SELECT count(*) AS violating_pairs FROM employees a, employees b
      WHERE a.Department = b.Department AND a.Manager <> b.Manager)
SELECT violating_pairs, n * (n - 1) AS total_pairs,
       CASE WHEN n < 2 THEN 0.0 ELSE violating_pairs / (n * (n - 1)) END AS error,
       CASE WHEN n < 2 THEN 0.0 ELSE violating_pairs / (n * (n - 1)) END <= 0.01 AS holds
FROM n, p
