SELECT t0.ID AS t0_ID, t1.ID AS t1_ID
FROM employees t0, employees t1
WHERE t0.ID = t1.ID
