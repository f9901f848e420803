-- Per-center accuracy of the moving-average forecast against actual orders.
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
p AS (
  SELECT center_id, meal_id, week, num_orders AS a,
         avg(num_orders) OVER (PARTITION BY center_id, meal_id ORDER BY week
                               ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS p
  FROM h WHERE num_orders IS NOT NULL AND week BETWEEN 1 AND 145)
SELECT center_id, count(*) AS n,
  sqrt(avg(power(ln(1 + greatest(p, 0)) - ln(1 + greatest(a, 0)), 2))) AS rmsle,
  sqrt(avg(power(a - p, 2))) AS rmse, avg(abs(a - p)) AS mae,
  100 * avg(abs((CASE WHEN a > 0 THEN a ELSE 1e-10 END - p) / CASE WHEN a > 0 THEN a ELSE 1e-10 END)) AS val_mape,
  avg(CASE WHEN abs((a - p) / greatest(1e-10, a)) <= 0.1 THEN 1.0 ELSE 0.0 END) AS within_10,
  avg(CASE WHEN abs((a - p) / greatest(1e-10, a)) <= 0.2 THEN 1.0 ELSE 0.0 END) AS within_20
FROM p WHERE p IS NOT NULL GROUP BY center_id
