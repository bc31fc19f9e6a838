SELECT t0.Mass AS t0_Mass, t0.OrbitalRadius AS t0_OrbitalRadius, t0.StarID AS t0_StarID, t0.Type AS t0_Type,
       t1.Mass AS t1_Mass, t1.OrbitalRadius AS t1_OrbitalRadius, t1.StarID AS t1_StarID, t1.Type AS t1_Type
FROM exoplanets t0, exoplanets t1
WHERE t0.Mass < t0.OrbitalRadius AND t0.StarID = t1.StarID AND t0.Type <> t1.Type
