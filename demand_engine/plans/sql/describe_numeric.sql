-- Descriptive statistics of every numeric landed column.
SELECT 'row_id' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT row_id::DOUBLE AS x FROM weekly_orders)
UNION ALL
SELECT 'week' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT week::DOUBLE AS x FROM weekly_orders)
UNION ALL
SELECT 'center_id' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT center_id::DOUBLE AS x FROM weekly_orders)
UNION ALL
SELECT 'meal_id' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT meal_id::DOUBLE AS x FROM weekly_orders)
UNION ALL
SELECT 'checkout_price' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT CASE WHEN isnan(checkout_price) THEN NULL ELSE checkout_price END AS x FROM weekly_orders)
UNION ALL
SELECT 'base_price' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT CASE WHEN isnan(base_price) THEN NULL ELSE base_price END AS x FROM weekly_orders)
UNION ALL
SELECT 'emailer_for_promotion' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT emailer_for_promotion::DOUBLE AS x FROM weekly_orders)
UNION ALL
SELECT 'homepage_featured' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT homepage_featured::DOUBLE AS x FROM weekly_orders)
UNION ALL
SELECT 'is_holiday' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT is_holiday::DOUBLE AS x FROM weekly_orders)
UNION ALL
SELECT 'num_orders' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT CASE WHEN isnan(num_orders) THEN NULL ELSE num_orders END AS x FROM weekly_orders)
UNION ALL
SELECT 'avg_temperature' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END AS x FROM weekly_orders)
UNION ALL
SELECT 'precipitation' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS x FROM weekly_orders)
