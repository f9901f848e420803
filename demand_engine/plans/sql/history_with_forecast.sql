-- Actual orders and forecasts on one week axis.
WITH h AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT row_id, week, center_id, meal_id,
           CASE WHEN isnan(checkout_price) THEN NULL ELSE checkout_price END AS checkout_price,
           CASE WHEN isnan(base_price) THEN NULL ELSE base_price END AS base_price,
           emailer_for_promotion, homepage_featured, is_holiday, promotion_type,
           CASE WHEN isnan(num_orders) THEN NULL ELSE num_orders END AS num_orders,
           CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END AS avg_temperature,
           CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation,
           loaded_at, source_file,
           row_number() OVER (PARTITION BY center_id, meal_id, week ORDER BY loaded_at DESC, row_id DESC) AS rn
    FROM weekly_orders
    WHERE week IS NOT NULL AND center_id IS NOT NULL AND meal_id IS NOT NULL)
  WHERE rn = 1),
f AS (
  SELECT center_id, meal_id, week, greatest(predicted_orders, 0.0) AS forecast, run_id, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY center_id, meal_id, week ORDER BY created_at DESC, run_id DESC) AS rn
    FROM forecast_snapshots
    WHERE predicted_orders IS NOT NULL AND NOT isnan(predicted_orders))
  WHERE rn = 1)
SELECT center_id, meal_id, week, 'actual' AS kind, num_orders AS value
FROM h WHERE num_orders IS NOT NULL AND week BETWEEN 1 AND 145
UNION ALL
SELECT center_id, meal_id, week, 'forecast', forecast FROM f
