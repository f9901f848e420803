-- Autocorrelation of weekly orders per series at lags 1..52, with significance bands.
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
v AS (SELECT center_id, meal_id, num_orders AS x,
             row_number() OVER (PARTITION BY center_id, meal_id ORDER BY week) AS t
      FROM h WHERE num_orders IS NOT NULL AND week BETWEEN 1 AND 145),
s AS (SELECT center_id, meal_id, count(*) AS n, avg(x) AS m FROM v GROUP BY center_id, meal_id HAVING count(*) >= 11),
d AS (SELECT v.center_id, v.meal_id, v.t, v.x - s.m AS dev FROM v JOIN s ON v.center_id = s.center_id AND v.meal_id = s.meal_id),
den AS (SELECT s.center_id, s.meal_id, s.n, sum(d.dev * d.dev) AS den
        FROM s JOIN d ON s.center_id = d.center_id AND s.meal_id = d.meal_id GROUP BY s.center_id, s.meal_id, s.n),
lags AS (SELECT center_id, meal_id, n, den, UNNEST(range(1, least(52, n - 1) + 1)) AS lag FROM den),
num AS (SELECT l.center_id, l.meal_id, l.lag, sum(a.dev * b.dev) AS num
        FROM lags l JOIN d a ON a.center_id = l.center_id AND a.meal_id = l.meal_id
        JOIN d b ON b.center_id = l.center_id AND b.meal_id = l.meal_id AND b.t = a.t + l.lag
        GROUP BY l.center_id, l.meal_id, l.lag)
SELECT l.center_id, l.meal_id, l.lag::INTEGER AS lag, CASE WHEN l.den <> 0 THEN num.num / l.den END AS r,
       1.96 / sqrt(l.n) AS band95, 2.576 / sqrt(l.n) AS band99
FROM lags l LEFT JOIN num ON l.center_id = num.center_id AND l.meal_id = num.meal_id AND l.lag = num.lag
