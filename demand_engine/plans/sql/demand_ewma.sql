-- Adjusted exponentially weighted mean of orders per series (span 4), in closed form.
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
r AS (SELECT center_id, meal_id, week, num_orders AS x,
             row_number() OVER (PARTITION BY center_id, meal_id ORDER BY week) AS t FROM h),
s AS (SELECT a.center_id, a.meal_id, a.week,
             sum(CASE WHEN b.x IS NOT NULL THEN pow(0.6, a.t - b.t) * b.x END) AS num,
             sum(CASE WHEN b.x IS NOT NULL THEN pow(0.6, a.t - b.t) ELSE 0 END) AS den
      FROM r a JOIN r b ON a.center_id = b.center_id AND a.meal_id = b.meal_id AND b.t <= a.t
      GROUP BY a.center_id, a.meal_id, a.week)
SELECT center_id, meal_id, week, CASE WHEN den > 0 THEN num / den END AS ewma FROM s
