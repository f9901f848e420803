-- Applicable holiday per center and horizon day: event, then country, then global layer.
WITH days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2022-10-12', DATE '2022-12-21', INTERVAL 1 DAY) t(d)),
g AS (SELECT c.center_id, c.country, days.date FROM centers c, days),
cand AS (
  SELECT g.center_id, g.date, h.name, h.factor, h.layer,
         CASE WHEN h.layer = 'event' AND h.year = year(g.date)
                   AND (list_contains(h.countries, g.country) OR h.countries[1] = 'global') THEN 0
              WHEN h.layer = 'country' AND h.country = g.country AND (h.year IS NULL OR h.year = year(g.date)) THEN 1
              WHEN h.layer = 'global' THEN 2 END AS rnk,
         h.list_position, h.holiday_id
  FROM g JOIN holidays h ON h.month = month(g.date) AND h.day = day(g.date)),
best AS (
  SELECT center_id, date, arg_min((name, factor, layer), (rnk, list_position, holiday_id)) AS b
  FROM cand WHERE rnk IS NOT NULL GROUP BY center_id, date)
SELECT g.center_id, g.date, coalesce(best.b[1], 'No Holiday') AS holiday_name,
       coalesce(best.b[2], 1.0) AS factor, coalesce(best.b[3], 'none') AS layer
FROM g LEFT JOIN best ON g.center_id = best.center_id AND g.date = best.date
