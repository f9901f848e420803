-- Dashboard plan summarised per center.
WITH f AS (
  SELECT center_id, meal_id, week, greatest(predicted_orders, 0.0) AS forecast, run_id, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY center_id, meal_id, week ORDER BY created_at DESC, run_id DESC) AS rn
    FROM forecast_snapshots
    WHERE predicted_orders IS NOT NULL AND NOT isnan(predicted_orders))
  WHERE rn = 1),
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
SELECT center_id, sum(final_inventory)::BIGINT AS total_units,
       sum(storage_cost + transport_cost + shortage_cost) AS total_cost,
       count(DISTINCT week) AS weeks,
       sum(storage_cost + transport_cost + shortage_cost) / count(DISTINCT week) AS cost_per_week,
       CASE WHEN sum(forecast) > 0
            THEN 1 - sum(greatest(0.0, forecast - final_inventory)) / sum(forecast) ELSE 1.0 END AS service_level
FROM priced GROUP BY center_id
