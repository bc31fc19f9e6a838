SELECT t0.StarID AS t0_StarID, t0.OrbitalRadius AS t0_OrbitalRadius,
       t1.StarID AS t1_StarID, t1.OrbitalRadius AS t1_OrbitalRadius
FROM exoplanets t0, exoplanets t1
WHERE t0.StarID = t1.StarID AND t0.OrbitalRadius < t1.OrbitalRadius
