-- Indicators of center type, category, cuisine and country over the fixed vocabulary.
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
r AS (SELECT h.center_id, h.meal_id, h.week, c.center_type, c.country, m.category, m.cuisine
      FROM h LEFT JOIN centers c ON h.center_id = c.center_id LEFT JOIN meals m ON h.meal_id = m.meal_id),
v(field, value) AS (VALUES ('center_type', 'TYPE_A'), ('center_type', 'TYPE_B'), ('center_type', 'TYPE_C'), ('category', 'Main'), ('category', 'Soup'), ('category', 'Salad'), ('category', 'Dessert'), ('category', 'Drink'), ('category', 'Side'), ('cuisine', 'Levantine'), ('cuisine', 'Nordic'), ('cuisine', 'Fusion'), ('cuisine', 'Coastal'), ('cuisine', 'Highland'), ('cuisine', 'Street'), ('country', 'Norvania'), ('country', 'Estmark'), ('country', 'Suldara'), ('country', 'Kerivo'), ('country', 'Tamsel'))
SELECT r.center_id, r.meal_id, r.week, v.field, v.value,
       CASE WHEN (v.field = 'center_type' AND r.center_type = v.value) OR (v.field = 'category' AND r.category = v.value)
              OR (v.field = 'cuisine' AND r.cuisine = v.value) OR (v.field = 'country' AND r.country = v.value)
            THEN 1 ELSE 0 END AS indicator
FROM r, v
