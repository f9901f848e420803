-- Orders per meal and promotion against the usual orders of the same series.
WITH h AS (
  SELECT center_id, meal_id, num_orders,
         nullif(lower(regexp_replace(promotion_type, '^\s+|\s+$', '', 'g')), '') AS promotion
  FROM (SELECT *, row_number() OVER (PARTITION BY center_id, meal_id, week ORDER BY loaded_at DESC, row_id DESC) AS rn
        FROM weekly_orders WHERE week IS NOT NULL AND center_id IS NOT NULL AND meal_id IS NOT NULL)
  WHERE rn = 1 AND week BETWEEN 1 AND 145 AND num_orders IS NOT NULL AND NOT isnan(num_orders)),
usual AS (SELECT center_id, meal_id, avg(num_orders) AS usual FROM h WHERE promotion IS NULL GROUP BY ALL)
SELECT meal_id, promotion, count(*) AS n, sum(num_orders) AS orders, sum(usual) AS expected,
       CASE WHEN sum(usual) > 0 THEN sum(num_orders) / sum(usual) END AS uplift
FROM h JOIN usual USING (center_id, meal_id) WHERE promotion IS NOT NULL GROUP BY meal_id, promotion
