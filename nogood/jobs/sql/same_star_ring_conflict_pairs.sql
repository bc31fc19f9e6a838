SELECT t0.StarID AS t0_StarID, t0.Rings AS t0_Rings, t1.StarID AS t1_StarID, t1.Rings AS t1_Rings
FROM exoplanets t0, exoplanets t1
WHERE t0.StarID = t1.StarID AND t0.Rings <> t1.Rings
