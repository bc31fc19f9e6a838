SELECT t0.ConfirmedMoons AS t0_ConfirmedMoons, t0.OrbitalPeriod AS t0_OrbitalPeriod, t0.Type AS t0_Type,
       t1.ConfirmedMoons AS t1_ConfirmedMoons, t1.OrbitalPeriod AS t1_OrbitalPeriod, t1.Type AS t1_Type
FROM exoplanets t0, exoplanets t1
WHERE t0.ConfirmedMoons >= t1.ConfirmedMoons AND t0.OrbitalPeriod <= t1.OrbitalPeriod AND t0.Type <> t1.Type
