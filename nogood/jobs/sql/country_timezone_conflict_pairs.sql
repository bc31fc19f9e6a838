SELECT t0.Country AS t0_Country, t0.Timezone AS t0_Timezone,
       t1.Country AS t1_Country, t1.Timezone AS t1_Timezone
FROM airports t0, airports t1
WHERE t0.Country = t1.Country AND t0.Timezone <> t1.Timezone
