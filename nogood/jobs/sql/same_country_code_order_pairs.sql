SELECT t0.Country AS t0_Country, t0.Code AS t0_Code, t1.Country AS t1_Country, t1.Code AS t1_Code
FROM airports t0, airports t1
WHERE t0.Country = t1.Country AND t0.Code <= t1.Code
