SELECT t0.Latitude AS t0_Latitude, t0.Longitude AS t0_Longitude, t0.Elevation AS t0_Elevation,
       t1.Latitude AS t1_Latitude, t1.Longitude AS t1_Longitude, t1.Elevation AS t1_Elevation
FROM airports t0, airports t1
WHERE t0.Latitude > t0.Longitude AND t1.Elevation < t1.Latitude
