SELECT t0.rid AS t0_rid, t0.Code AS t0_Code, t0.Country AS t0_Country, t0.Timezone AS t0_Timezone,
       t0.Latitude AS t0_Latitude, t0.Longitude AS t0_Longitude, t0.Elevation AS t0_Elevation,
       t1.rid AS t1_rid, t1.Code AS t1_Code, t1.Country AS t1_Country, t1.Timezone AS t1_Timezone,
       t1.Latitude AS t1_Latitude, t1.Longitude AS t1_Longitude, t1.Elevation AS t1_Elevation
FROM airports t0, airports t1
WHERE t0.Country = t1.Country AND t0.Elevation > t1.Elevation
