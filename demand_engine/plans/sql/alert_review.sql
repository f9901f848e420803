-- What each active rule did on every forecast run, and what the orders of those weeks call for.
WITH v AS (SELECT DISTINCT run_id, center_id, meal_id, week, predicted_orders AS x FROM forecast_snapshots
           WHERE predicted_orders IS NOT NULL AND NOT isnan(predicted_orders)),
top AS (SELECT *, lead(x) OVER w AS prev, lead(week) OVER w AS prev_week, row_number() OVER w AS rn
        FROM v WINDOW w AS (PARTITION BY run_id, center_id, meal_id ORDER BY week DESC)),
landed AS (SELECT center_id, meal_id, week, num_orders, loaded_at, row_id FROM weekly_orders
           UNION ALL SELECT center_id, meal_id, week, num_orders, loaded_at, row_id FROM order_updates),
a AS (SELECT center_id, meal_id, week, CASE WHEN isnan(num_orders) THEN NULL ELSE num_orders END AS x
      FROM (SELECT *, row_number() OVER (PARTITION BY center_id, meal_id, week ORDER BY loaded_at DESC, row_id DESC) AS rn
            FROM landed WHERE week BETWEEN 1 AND 155 AND center_id IS NOT NULL AND meal_id IS NOT NULL) WHERE rn = 1),
j AS (SELECT r.rule_id, t.run_id, t.week, t.x AS last, t.prev, a1.x AS actual_last, a2.x AS actual_prev,
             r.threshold_type AS kind, r.threshold_value AS lim
      FROM alert_rules r JOIN subscribers u ON r.user_id = u.user_id
      JOIN top t ON t.rn = 1 AND r.center_id = t.center_id AND r.meal_id = t.meal_id
      LEFT JOIN a a1 ON a1.center_id = t.center_id AND a1.meal_id = t.meal_id AND a1.week = t.week
      LEFT JOIN a a2 ON a2.center_id = t.center_id AND a2.meal_id = t.meal_id AND a2.week = t.prev_week
      WHERE r.is_active),
f AS (SELECT *, coalesce(CASE kind WHEN 'above' THEN last > lim WHEN 'below' THEN last < lim WHEN 'change_rate' THEN
                           abs(CASE WHEN prev = 0 THEN 0.0 ELSE (last - prev) / prev * 100 END) > lim END, false) AS fired,
             CASE kind WHEN 'above' THEN actual_last > lim WHEN 'below' THEN actual_last < lim WHEN 'change_rate' THEN
               CASE WHEN actual_last IS NOT NULL THEN
                 abs(CASE WHEN actual_prev = 0 THEN 0.0 ELSE (actual_last - actual_prev) / actual_prev * 100 END) > lim END
             END AS due FROM j)
SELECT rule_id, run_id, week, last, prev, fired, actual_last, actual_prev, due,
       CASE WHEN fired AND due THEN 'hit' WHEN fired AND NOT due THEN 'false_alarm' WHEN due THEN 'missed'
            WHEN NOT due THEN 'quiet' END AS outcome
FROM f
