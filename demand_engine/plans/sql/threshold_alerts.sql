-- Level and change-rate alerts of active rules on each series' latest run.
WITH runs AS (SELECT center_id, meal_id, arg_max(run_id, (created_at, run_id)) AS run_id
              FROM forecast_snapshots GROUP BY center_id, meal_id),
v AS (SELECT DISTINCT s.center_id, s.meal_id, s.week, s.predicted_orders
      FROM forecast_snapshots s JOIN runs r USING (center_id, meal_id, run_id)
      WHERE s.predicted_orders IS NOT NULL AND NOT isnan(s.predicted_orders)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY center_id, meal_id ORDER BY week DESC) AS rn FROM v),
lp AS (SELECT center_id, meal_id, max(predicted_orders) FILTER (WHERE rn = 1) AS last,
              max(predicted_orders) FILTER (WHERE rn = 2) AS prev
       FROM ranked WHERE rn <= 2 GROUP BY center_id, meal_id),
j AS (SELECT r.rule_id, r.user_id, r.center_id, r.meal_id, r.threshold_type, r.threshold_value, lp.last, lp.prev,
             CASE WHEN lp.prev = 0 THEN 0.0 ELSE (lp.last - lp.prev) / lp.prev * 100 END AS rt
      FROM alert_rules r JOIN subscribers u ON r.user_id = u.user_id
      JOIN lp ON r.center_id = lp.center_id AND r.meal_id = lp.meal_id
      WHERE r.is_active)
SELECT rule_id, user_id, center_id, meal_id, threshold_type, threshold_value, last, prev,
       CASE WHEN threshold_type = 'change_rate' THEN rt END AS rate,
       CASE WHEN threshold_type = 'change_rate' THEN CASE WHEN rt > 0 THEN 'increase' ELSE 'decrease' END END AS direction
FROM j
WHERE last IS NOT NULL AND (
  (threshold_type = 'above' AND last > threshold_value) OR
  (threshold_type = 'below' AND last < threshold_value) OR
  (threshold_type = 'change_rate' AND prev IS NOT NULL AND abs(rt) > threshold_value))
