-- Latest usable forecast per series and week, negatives as 0.
WITH f AS (
  SELECT center_id, meal_id, week, greatest(predicted_orders, 0.0) AS forecast, run_id, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY center_id, meal_id, week ORDER BY created_at DESC, run_id DESC) AS rn
    FROM forecast_snapshots
    WHERE predicted_orders IS NOT NULL AND NOT isnan(predicted_orders))
  WHERE rn = 1)
SELECT center_id, meal_id, week, forecast, run_id, created_at FROM f
