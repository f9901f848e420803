-- Per landed file: copies, bad keys, late rows, superseded records and missing orders.
WITH w AS (SELECT *, CASE WHEN isnan(num_orders) THEN NULL ELSE num_orders END AS orders,
                  (week IS NULL OR center_id IS NULL OR meal_id IS NULL OR week NOT BETWEEN 1 AND 155) AS bad
           FROM weekly_orders),
cur AS (SELECT row_id FROM (
          SELECT row_id, row_number() OVER (PARTITION BY center_id, meal_id, week
                                            ORDER BY loaded_at DESC, row_id DESC) AS rn
          FROM w WHERE NOT bad) WHERE rn = 1),
sup AS (SELECT source_file, count(*) AS superseded_rows FROM (
          SELECT DISTINCT source_file, row_id FROM w WHERE NOT bad) x
        WHERE row_id NOT IN (SELECT row_id FROM cur) GROUP BY source_file)
SELECT w.source_file, count(*) AS rows_landed, count(*) - count(DISTINCT row_id) AS duplicate_rows,
       count(*) FILTER (WHERE bad) AS bad_key_rows,
       count(*) FILTER (WHERE NOT bad AND loaded_at > TIMESTAMPTZ '2020-01-01 00:00:00+00'
                        + to_days(7 * week) + INTERVAL 7 DAY) AS late_rows,
       coalesce(any_value(sup.superseded_rows), 0) AS superseded_rows,
       count(*) FILTER (WHERE week BETWEEN 1 AND 145 AND orders IS NULL) AS missing_orders
FROM w LEFT JOIN sup ON w.source_file = sup.source_file
GROUP BY w.source_file
