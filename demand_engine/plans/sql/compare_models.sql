-- Accuracy of the moving-average and last-value predictions.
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
lv AS (SELECT *, lag(num_orders) OVER (PARTITION BY center_id, meal_id ORDER BY week) AS last_value FROM h),
e0 AS (SELECT *, avg(num_orders) OVER (PARTITION BY center_id, meal_id ORDER BY week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS p
       FROM lv WHERE num_orders IS NOT NULL AND week BETWEEN 1 AND 145),
e AS (SELECT *, num_orders AS a FROM e0 WHERE p IS NOT NULL),
l AS (SELECT 'moving_average' AS model, a, p AS pr FROM e
      UNION ALL SELECT 'last_value', a, last_value FROM e WHERE last_value IS NOT NULL)
SELECT model, count(*) AS n, avg(abs(a - pr)) AS mae, sqrt(avg((a - pr) * (a - pr))) AS rmse,
       100 * avg(abs((a - pr) / a)) FILTER (WHERE a <> 0) AS mape,
       CASE WHEN sum(abs(a)) <> 0 THEN 100 * sum(abs(a - pr)) / sum(abs(a)) END AS wmape,
       CASE WHEN var_pop(a) = 0 THEN CASE WHEN sum((a - pr) * (a - pr)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((a - pr) * (a - pr)) / (var_pop(a) * count(*)) END AS r2,
       avg(pr - a) AS bias
FROM l GROUP BY model
