-- Mean of tree and sequence forecasts, or the tree value alone.
WITH v AS (SELECT center_id, meal_id, week, model_name,
                  arg_max(predicted_orders, (created_at, run_id)) AS v
           FROM forecast_snapshots WHERE predicted_orders IS NOT NULL AND NOT isnan(predicted_orders)
           GROUP BY center_id, meal_id, week, model_name),
t AS (SELECT center_id, meal_id, week, v AS tree FROM v WHERE model_name = 'boosted_trees'),
s AS (SELECT center_id, meal_id, week, v AS seq FROM v WHERE model_name = 'sequence')
SELECT t.center_id, t.meal_id, t.week, t.tree, s.seq,
       round_even(greatest(CASE WHEN s.seq IS NOT NULL THEN (t.tree + s.seq) / 2 ELSE t.tree END, 0.0), 0) AS blended
FROM t LEFT JOIN s ON t.center_id = s.center_id AND t.meal_id = s.meal_id AND t.week = s.week
