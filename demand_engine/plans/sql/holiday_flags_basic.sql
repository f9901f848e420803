-- History rows whose week start is a country holiday of the center.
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
r AS (SELECT h.center_id, h.meal_id, h.week, CAST(DATE '2020-01-01' + 7 * (h.week - 1) AS DATE) AS week_start,
             c.country
      FROM h LEFT JOIN centers c ON h.center_id = c.center_id),
m AS (SELECT r.center_id, r.meal_id, r.week, arg_max(hl.name, (hl.factor, -hl.holiday_id)) AS name,
             max(hl.factor) AS factor
      FROM r JOIN holidays hl ON hl.layer = 'country' AND hl.country = r.country
           AND hl.month = month(r.week_start) AND hl.day = day(r.week_start)
           AND (hl.year IS NULL OR hl.year = year(r.week_start))
      GROUP BY r.center_id, r.meal_id, r.week)
SELECT r.center_id, r.meal_id, r.week, r.week_start, m.name IS NOT NULL AS is_holiday_day,
       m.name AS holiday_name, coalesce(m.factor, 1.0) AS factor
FROM r LEFT JOIN m ON r.center_id = m.center_id AND r.meal_id = m.meal_id AND r.week = m.week
