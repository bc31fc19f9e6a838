SELECT t0.ID AS t0_ID, t0.Name AS t0_Name, t1.ID AS t1_ID, t1.Name AS t1_Name,
       '¬(t0.ID == t1.ID ^ t0.Name <> t1.Name)' AS rule
FROM employees t0, employees t1
WHERE t0.ID = t1.ID AND t0.Name <> t1.Name
