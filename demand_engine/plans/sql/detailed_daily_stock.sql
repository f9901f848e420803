-- Library plan: required inventory per series-week and its seven-day stock timeline
-- (the daily recurrence in closed form: max(0, (r + d/s)(1-s)^(k-1) - d/s)).
WITH f AS (
  SELECT center_id, meal_id, week, greatest(predicted_orders, 0.0) AS forecast, run_id, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY center_id, meal_id, week ORDER BY created_at DESC, run_id DESC) AS rn
    FROM forecast_snapshots
    WHERE predicted_orders IS NOT NULL AND NOT isnan(predicted_orders))
  WHERE rn = 1),
n AS (SELECT *, coalesce(lead(forecast) OVER (PARTITION BY center_id, meal_id ORDER BY week), forecast) AS nx FROM f),
l AS (SELECT *, sum(nx) OVER (PARTITION BY center_id, meal_id ORDER BY week
                              ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) / 3.0 AS ltd FROM n),
r AS (SELECT *, greatest(forecast * 1.1, ltd * 3 * 1.1) AS rr FROM l),
u AS (SELECT *, rr + rr * 0.05 AS uu FROM r),
q AS (SELECT *, ceil(uu + uu * (1 / 0.9 - 1))::BIGINT AS req FROM u),
days AS (SELECT UNNEST(range(1, 8)) AS day),
s AS (SELECT q.center_id, q.meal_id, q.week, q.forecast, q.req, days.day, q.forecast / 7 AS dd, 0.05 / 7 AS sp
      FROM q, days),
lv AS (SELECT *, CASE WHEN day = 1 THEN req::DOUBLE
                      ELSE greatest(0.0, (req + dd / sp) * pow(1 - sp, day - 1) - dd / sp) END AS level FROM s),
stock AS (SELECT center_id, meal_id, week, day, ((week - 1) * 7 + day)::INTEGER AS day_of_year,
                 req AS required_inventory, level AS inventory_level, dd AS daily_demand,
                 level * sp AS daily_spoilage, level * 0.5 AS inventory_cost, level < dd AS stockout,
                 greatest(0.0, dd - level) AS shortage_units, greatest(0.0, dd - level) * 10 AS shortage_cost,
                 forecast
          FROM lv)
SELECT center_id, meal_id, week, day, day_of_year, required_inventory, inventory_level, daily_demand,
       daily_spoilage, inventory_cost, stockout, shortage_units, shortage_cost
FROM stock
