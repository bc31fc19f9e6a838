SELECT WeekStart, count(*) AS rows,
       count(*) FILTER (WHERE Bonus < Hours) AS violating,
       count(*) FILTER (WHERE Bonus < Hours) / count(*) AS share
FROM timesheets GROUP BY WeekStart
