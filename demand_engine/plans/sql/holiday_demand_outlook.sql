-- Holidays ahead of each center, their colour mark and the extra orders of the day.
WITH days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2022-10-12', DATE '2022-12-21', INTERVAL 1 DAY) t(d)),
cand AS (
  SELECT c.center_id, days.date, h.name, h.factor, h.list_position, h.holiday_id,
         CASE WHEN h.layer = 'event' AND h.year = year(days.date)
                   AND (list_contains(h.countries, c.country) OR h.countries[1] = 'global') THEN 0
              WHEN h.layer = 'country' AND h.country = c.country AND (h.year IS NULL OR h.year = year(days.date)) THEN 1
              WHEN h.layer = 'global' THEN 2 END AS rnk
  FROM centers c, days JOIN holidays h ON h.month = month(days.date) AND h.day = day(days.date)),
best AS (SELECT center_id, date, arg_min((name, factor), (rnk, list_position, holiday_id)) AS b
         FROM cand WHERE rnk IS NOT NULL GROUP BY center_id, date),
runs AS (SELECT *, row_number() OVER (PARTITION BY center_id, meal_id, week ORDER BY created_at DESC, run_id DESC) AS rn
         FROM forecast_snapshots WHERE predicted_orders IS NOT NULL AND NOT isnan(predicted_orders)),
daily AS (SELECT center_id, week, sum(greatest(predicted_orders, 0.0)) / 7 AS daily FROM runs WHERE rn = 1 GROUP BY ALL),
o AS (SELECT center_id, date, b[1] AS holiday_name, b[2] AS factor, CAST(trunc((b[2] - 1) * 100) AS INT) AS impact_pct,
             CAST(floor((date - DATE '2020-01-01') / 7) AS INT) + 1 AS week FROM best)
SELECT o.center_id, o.date, holiday_name, factor, impact_pct,
       CASE WHEN impact_pct > 50 THEN 'red' WHEN impact_pct > 30 THEN 'orange' ELSE 'blue' END AS colour,
       daily AS daily_forecast, daily * (factor - 1) AS extra_orders
FROM o LEFT JOIN daily ON o.center_id = daily.center_id AND o.week = daily.week
