-- Cost type totals of the dashboard plan and their share of each center's cost.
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
  FROM plan),
t AS (SELECT center_id, sum(storage_cost) AS storage, sum(transport_cost) AS transport,
             sum(shortage_cost) AS shortage FROM priced GROUP BY center_id),
l AS (UNPIVOT t ON storage, transport, shortage INTO NAME cost_type VALUE total)
SELECT center_id, cost_type, total,
       CASE WHEN sum(total) OVER (PARTITION BY center_id) <> 0
            THEN 100.0 * total / sum(total) OVER (PARTITION BY center_id) END AS share_pct
FROM l
