-- Missing numeric history values filled with the column's overall median.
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
med AS (SELECT median(checkout_price) AS m_checkout_price, median(base_price) AS m_base_price, median(num_orders) AS m_num_orders, median(avg_temperature) AS m_avg_temperature, median(precipitation) AS m_precipitation FROM h)
SELECT center_id, meal_id, week, coalesce(checkout_price, m_checkout_price) AS checkout_price, coalesce(base_price, m_base_price) AS base_price, coalesce(num_orders, m_num_orders) AS num_orders, coalesce(avg_temperature, m_avg_temperature) AS avg_temperature, coalesce(precipitation, m_precipitation) AS precipitation
FROM h, med
