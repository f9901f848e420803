-- Promotion types filled with the most frequent value, as one indicator per stored value.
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
m AS (SELECT promotion_type AS mode FROM h WHERE promotion_type IS NOT NULL
      GROUP BY promotion_type ORDER BY count(*) DESC, promotion_type LIMIT 1),
v AS (SELECT DISTINCT promotion_type AS promo_value FROM h WHERE promotion_type IS NOT NULL)
SELECT h.center_id, h.meal_id, h.week, v.promo_value,
       CASE WHEN coalesce(h.promotion_type, (SELECT mode FROM m)) = v.promo_value THEN 1 ELSE 0 END AS indicator
FROM h, v
