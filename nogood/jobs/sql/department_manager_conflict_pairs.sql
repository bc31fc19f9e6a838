SELECT t0.Department AS t0_Department, t0.Manager AS t0_Manager,
       t1.Department AS t1_Department, t1.Manager AS t1_Manager
FROM employees t0, employees t1
WHERE t0.Department = t1.Department AND t0.Manager <> t1.Manager
