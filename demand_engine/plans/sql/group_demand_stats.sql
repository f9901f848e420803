-- Center and meal mean and sample deviation of orders on every history row.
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
v AS (SELECT * FROM h WHERE num_orders IS NOT NULL AND week BETWEEN 1 AND 145),
c AS (SELECT center_id, avg(num_orders) AS center_mean, stddev_samp(num_orders) AS center_std FROM v GROUP BY 1),
m AS (SELECT meal_id, avg(num_orders) AS meal_mean, stddev_samp(num_orders) AS meal_std FROM v GROUP BY 1)
SELECT h.center_id, h.meal_id, h.week, c.center_mean, c.center_std, m.meal_mean, m.meal_std
FROM h LEFT JOIN c ON h.center_id = c.center_id LEFT JOIN m ON h.meal_id = m.meal_id
