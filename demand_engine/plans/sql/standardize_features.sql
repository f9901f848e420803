-- Z-scores with means and population deviations of training weeks.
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
s AS (SELECT avg(checkout_price) FILTER (WHERE week <= 116) AS m_checkout_price, stddev_pop(checkout_price) FILTER (WHERE week <= 116) AS s_checkout_price, avg(base_price) FILTER (WHERE week <= 116) AS m_base_price, stddev_pop(base_price) FILTER (WHERE week <= 116) AS s_base_price, avg(num_orders) FILTER (WHERE week <= 116) AS m_num_orders, stddev_pop(num_orders) FILTER (WHERE week <= 116) AS s_num_orders, avg(avg_temperature) FILTER (WHERE week <= 116) AS m_avg_temperature, stddev_pop(avg_temperature) FILTER (WHERE week <= 116) AS s_avg_temperature, avg(precipitation) FILTER (WHERE week <= 116) AS m_precipitation, stddev_pop(precipitation) FILTER (WHERE week <= 116) AS s_precipitation FROM h)
SELECT center_id, meal_id, week,
       (checkout_price - m_checkout_price) / CASE WHEN s_checkout_price = 0 THEN 1 ELSE s_checkout_price END AS checkout_price_z, (base_price - m_base_price) / CASE WHEN s_base_price = 0 THEN 1 ELSE s_base_price END AS base_price_z, (num_orders - m_num_orders) / CASE WHEN s_num_orders = 0 THEN 1 ELSE s_num_orders END AS num_orders_z, (avg_temperature - m_avg_temperature) / CASE WHEN s_avg_temperature = 0 THEN 1 ELSE s_avg_temperature END AS avg_temperature_z, (precipitation - m_precipitation) / CASE WHEN s_precipitation = 0 THEN 1 ELSE s_precipitation END AS precipitation_z
FROM h, s
