-- Dates, seasonal week, caption and forecast date of each forecast week.
WITH w AS (SELECT DISTINCT week FROM forecast_snapshots),
d AS (SELECT week, CAST(DATE '2020-01-01' + 7 * (week - 1) AS DATE) AS week_start,
             CAST(DATE '2020-01-01' + 7 * (week - 1) + 6 AS DATE) AS week_end FROM w)
SELECT week, week_start, week_end, (floor(dayofyear(week_start) / 7) + 1)::INTEGER AS seasonal_week,
       strftime(week_start, '%b %-d') || ' - ' || strftime(week_end, '%b %-d') || ', ' || strftime(week_end, '%Y') AS caption,
       CAST(DATE '2022-10-17' + 7 * (week - (SELECT min(week) FROM w)) AS DATE) AS forecast_date
FROM d
