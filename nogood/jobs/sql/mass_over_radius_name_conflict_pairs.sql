SELECT t0.StarID AS t0_StarID, t0.Mass AS t0_Mass, t0.OrbitalRadius AS t0_OrbitalRadius, t0.Name AS t0_Name,
       t1.StarID AS t1_StarID, t1.Mass AS t1_Mass, t1.OrbitalRadius AS t1_OrbitalRadius, t1.Name AS t1_Name
FROM exoplanets t0, exoplanets t1
WHERE t1.StarID = t0.StarID AND t0.Mass > t1.OrbitalRadius AND t0.Name <> t1.Name
