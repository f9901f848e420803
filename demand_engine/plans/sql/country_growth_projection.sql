-- Yearly demand per country from its first-year base, linear uplift and compound growth.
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
b AS (SELECT c.country, sum(h.num_orders) AS base FROM h JOIN centers c ON h.center_id = c.center_id
      WHERE c.country IS NOT NULL AND h.week BETWEEN 1 AND 52 GROUP BY c.country),
y AS (SELECT range::INTEGER AS year FROM range(2020, 2031))
SELECT b.country, y.year, b.base * (1 + 0.02 * (y.year - 2020)) * pow(1.02, y.year - 2020) AS projected
FROM b, y
