-- Meals ranked by mean weekly orders times the 2025 trend factor.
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
s AS (SELECT meal_id, avg(num_orders) AS mean_orders,
             avg(num_orders) * (1 + 0.15 * sin(pi() * 5 / 15)) AS score
      FROM h WHERE num_orders IS NOT NULL AND week BETWEEN 1 AND 145 GROUP BY meal_id)
SELECT s.meal_id, trim(m.meal_name) AS meal_name, s.mean_orders, s.score,
       row_number() OVER (ORDER BY s.score DESC, s.meal_id) AS rank
FROM s LEFT JOIN meals m ON s.meal_id = m.meal_id
