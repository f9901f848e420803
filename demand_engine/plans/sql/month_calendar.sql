-- Day-by-day calendar per country with the applicable holiday, factor, tier and ISO week.
WITH days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2022-09-01', DATE '2023-04-01', INTERVAL 1 DAY) t(d)),
countries AS (SELECT DISTINCT country FROM holidays WHERE country IS NOT NULL UNION SELECT 'global'),
g AS (SELECT countries.country, days.date FROM countries, days),
cand AS (
  SELECT g.country, g.date, h.name, h.factor,
         CASE WHEN h.layer = 'event' AND h.year = year(g.date)
                   AND (list_contains(h.countries, g.country) OR h.countries[1] = 'global') THEN 0
              WHEN h.layer = 'country' AND h.country = g.country AND (h.year IS NULL OR h.year = year(g.date)) THEN 1
              WHEN h.layer = 'global' THEN 2 END AS rnk,
         h.list_position, h.holiday_id
  FROM g JOIN holidays h ON h.month = month(g.date) AND h.day = day(g.date)),
best AS (
  SELECT country, date, arg_min((name, factor), (rnk, list_position, holiday_id)) AS b
  FROM cand WHERE rnk IS NOT NULL GROUP BY country, date)
SELECT g.country, g.date, strftime(g.date, '%a') AS weekday, best.b[1] AS holiday,
       coalesce(best.b[2], 1.0) AS factor,
       CASE WHEN best.b IS NULL THEN NULL WHEN best.b[2] >= 1.7 THEN 'major'
            WHEN best.b[2] >= 1.4 THEN 'medium' ELSE 'minor' END AS tier,
       weekofyear(g.date)::INTEGER AS iso_week
FROM g LEFT JOIN best ON g.country = best.country AND g.date = best.date
