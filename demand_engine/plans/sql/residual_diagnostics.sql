-- Per-series residual mean, deviation, Durbin-Watson and prediction/error correlation.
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
r AS (SELECT center_id, meal_id, week, p, a - p AS res FROM e),
d AS (SELECT *, res - lag(res) OVER (PARTITION BY center_id, meal_id ORDER BY week) AS dres FROM r)
SELECT center_id, meal_id, count(*) AS n, avg(res) AS mean_e, stddev_pop(res) AS std_e,
       CASE WHEN sum(res * res) <> 0 THEN coalesce(sum(dres * dres), 0) / sum(res * res) END AS durbin_watson,
       CASE WHEN var_pop(p) > 0 AND var_pop(abs(res)) > 0 THEN corr(p, abs(res)) END AS corr_p_abs_e
FROM d GROUP BY center_id, meal_id HAVING count(*) >= 2
