-- Upload cleaning: median weeks, rows without keys dropped, median orders, whole weeks.
WITH w AS (SELECT row_id, week, center_id, meal_id,
                  CASE WHEN isnan(num_orders) THEN NULL ELSE num_orders END AS num_orders, loaded_at
           FROM weekly_orders),
wm AS (SELECT median(week::DOUBLE) AS mw FROM w),
k AS (SELECT row_id, coalesce(week::DOUBLE, mw) AS wk, center_id, meal_id, num_orders, loaded_at
      FROM w, wm WHERE center_id IS NOT NULL AND meal_id IS NOT NULL),
om AS (SELECT median(num_orders) AS mo FROM k)
SELECT row_id, trunc(wk)::INTEGER AS week, center_id, meal_id, coalesce(num_orders, mo) AS num_orders, loaded_at
FROM k, om
