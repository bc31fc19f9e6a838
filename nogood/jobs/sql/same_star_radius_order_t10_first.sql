SELECT t10.StarID AS t10_StarID, t10.OrbitalRadius AS t10_OrbitalRadius,
       t2.StarID AS t2_StarID, t2.OrbitalRadius AS t2_OrbitalRadius
FROM exoplanets t2, exoplanets t10
WHERE t2.StarID = t10.StarID AND t2.OrbitalRadius < t10.OrbitalRadius
