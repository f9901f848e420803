-- One-row overview of the landed order history.
SELECT count(*) AS rows, 15 AS columns, max(week) AS last_week, count(DISTINCT week) AS distinct_weeks,
       count(DISTINCT center_id) AS distinct_centers, count(DISTINCT meal_id) AS distinct_meals,
       count(DISTINCT CASE WHEN center_id IS NOT NULL AND meal_id IS NOT NULL
                           THEN (center_id, meal_id) END) AS series,
       min(center_id) AS min_center, min(meal_id) AS min_meal
FROM weekly_orders
