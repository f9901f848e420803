-- Lags and trailing row-frame statistics of orders per series-week.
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
  WHERE rn = 1)
SELECT center_id, meal_id, week,
  lag(num_orders, 1) OVER w AS lag_1_demand, lag(num_orders, 2) OVER w AS lag_2_demand,
  lag(num_orders, 4) OVER w AS lag_4_demand,
  avg(num_orders) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_mean_4,
  avg(num_orders) OVER (w ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS rolling_mean_8,
  stddev_samp(num_orders) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_std_4,
  stddev_samp(num_orders) OVER (w ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS rolling_std_8,
  (week % 52)::INTEGER AS week_of_year, ((week % 52) // 13 + 1)::INTEGER AS quarter
FROM h WINDOW w AS (PARTITION BY center_id, meal_id ORDER BY week)
