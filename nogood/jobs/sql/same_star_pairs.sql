SELECT t0.StarID AS t0_StarID, t1.StarID AS t1_StarID
FROM exoplanets t0, exoplanets t1
WHERE t0.StarID = t1.StarID
