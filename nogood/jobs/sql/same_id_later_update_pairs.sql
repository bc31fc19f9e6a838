SELECT t0.ID AS t0_ID, t0.UpdatedAt AS t0_UpdatedAt, t1.ID AS t1_ID, t1.UpdatedAt AS t1_UpdatedAt
FROM employees t0, employees t1
WHERE t0.ID = t1.ID AND t0.UpdatedAt >= t1.UpdatedAt
