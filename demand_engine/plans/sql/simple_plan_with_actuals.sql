-- Dashboard plan with lead time 1 on a moving-average forecast, against actual orders.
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
f AS (SELECT center_id, meal_id, week, a AS num_orders, p AS forecast,
             greatest(p * 1.1, p * 1 * 1.1) AS r FROM e),
pl AS (SELECT *, ceil(r + r * 0.05)::BIGINT AS final_inventory FROM f)
SELECT center_id, meal_id, week, num_orders, forecast, final_inventory,
       greatest(0.0, num_orders - final_inventory) AS shortage_units,
       10.0 * greatest(0.0, num_orders - final_inventory) AS shortage_cost,
       greatest(0.0, num_orders - final_inventory) = 0 AS covered
FROM pl
