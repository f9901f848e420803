-- Total forecast per week and mean forecast per series.
WITH f AS (
  SELECT center_id, meal_id, week, greatest(predicted_orders, 0.0) AS forecast, run_id, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY center_id, meal_id, week ORDER BY created_at DESC, run_id DESC) AS rn
    FROM forecast_snapshots
    WHERE predicted_orders IS NOT NULL AND NOT isnan(predicted_orders))
  WHERE rn = 1)
SELECT 'week' AS kind, week::BIGINT AS key_a, NULL::BIGINT AS key_b, sum(forecast) AS value FROM f GROUP BY week
UNION ALL
SELECT 'series', center_id, meal_id, avg(forecast) FROM f GROUP BY center_id, meal_id
