-- Units and cost per center over the last ten history weeks from a moving-average forecast.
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
ma AS (
  SELECT center_id, meal_id, week,
         avg(num_orders) OVER (PARTITION BY center_id, meal_id ORDER BY week
                               ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS forecast
  FROM h WHERE num_orders IS NOT NULL),
f AS (SELECT * FROM ma WHERE forecast IS NOT NULL AND week > 135),
plan AS (
  SELECT *, ceil(required_inventory + required_inventory * 0.05)::BIGINT AS final_inventory,
         required_inventory * 0.05 AS spoilage_adjustment
  FROM (SELECT *, greatest(base_inventory, lead_time_demand * 3 * 1.1) AS required_inventory
        FROM (SELECT center_id, meal_id, week, forecast, forecast * 1.1 AS base_inventory,
                     avg(forecast) OVER (PARTITION BY center_id, meal_id ORDER BY week
                                         ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS lead_time_demand
              FROM f))),
priced AS (
  SELECT *, final_inventory * 0.5 * 7 AS storage_cost, final_inventory * 2.0 AS transport_cost,
         greatest(0.0, forecast - final_inventory) * 10.0 AS shortage_cost
  FROM plan)
SELECT center_id, count(*) AS plan_rows, sum(final_inventory)::BIGINT AS total_units,
       sum(storage_cost + transport_cost + shortage_cost) AS total_cost
FROM priced GROUP BY center_id
