SELECT t0.rid AS t0_rid, t0.ID AS t0_ID, t1.rid AS t1_rid, t1.ID AS t1_ID
FROM employees t0, employees t1
WHERE t0.ID = t1.ID AND t0.rid <> t1.rid
